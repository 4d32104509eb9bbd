-- Runs of failed polls: a poll fails without an answer, with an error status, or with a body that is not JSON.
WITH polls AS (
  SELECT line_name AS line, fetched_at,
         bool_and(status IS NULL OR body IS NULL OR status >= 400 OR NOT json_valid(decode(body))) AS failed
  FROM poll_responses GROUP BY ALL
), runs AS (
  SELECT *, coalesce(sum((NOT failed)::INT) OVER (
           PARTITION BY line ORDER BY fetched_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run
  FROM polls
)
SELECT line, min(fetched_at) FILTER (failed) AS started_at, count(*) FILTER (failed) AS failed_polls,
       max(fetched_at) FILTER (NOT failed) AS recovered_at
FROM runs GROUP BY line, run HAVING count(*) FILTER (failed) > 0
