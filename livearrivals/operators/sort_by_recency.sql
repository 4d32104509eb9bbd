-- Each stored row's 1-based place, newest observation first.
SELECT seq, row_number() OVER (ORDER BY observed_at DESC NULLS FIRST, seq DESC) AS position
FROM arrivals_track
ORDER BY position
