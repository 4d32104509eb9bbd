-- Rows each purge tick removes from the stored table, in tick order, and rows left.
WITH purges AS (
    SELECT tick_id, as_of, row_number() OVER (PARTITION BY as_of ORDER BY tick_id) AS k
    FROM clock_ticks
    WHERE kind = 'purge'
), instants AS (
    SELECT DISTINCT as_of FROM purges
), first_purge AS (
    SELECT a.seq, min(i.as_of) AS purged_at
    FROM arrivals_track a
    JOIN instants i ON a.expires_at < i.as_of
    GROUP BY a.seq
), per_instant AS (
    SELECT purged_at, count(*) AS n FROM first_purge GROUP BY purged_at
), report AS (
    SELECT p.tick_id, p.as_of, CASE WHEN p.k = 1 THEN coalesce(c.n, 0) ELSE 0 END AS deleted
    FROM purges p
    LEFT JOIN per_instant c ON c.purged_at = p.as_of
)
SELECT tick_id, as_of, CAST(deleted AS BIGINT) AS deleted,
       CAST((SELECT count(*) FROM arrivals_track)
            - sum(deleted) OVER (ORDER BY as_of, tick_id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS remaining
FROM report
