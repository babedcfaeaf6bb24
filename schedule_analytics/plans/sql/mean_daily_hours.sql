WITH d AS (
  SELECT CAST(begin_ts AS DATE) AS meeting_date, SUM(date_diff('second', begin_ts, end_ts)) AS seconds
  FROM meetings GROUP BY 1
), a AS (
  SELECT SUM(seconds) AS s, COUNT(*) AS n,
         CAST(floor(SUM(seconds) / (60.0 * COUNT(*))) AS BIGINT) AS minutes
  FROM d
)
SELECT CASE WHEN n > 0 THEN s / (3600.0 * n) END AS mean_hours,
       CASE WHEN n > 0 THEN CAST(CAST(floor(minutes / 60.0) AS BIGINT) AS VARCHAR) || 'h' || CAST(((minutes % 60) + 60) % 60 AS VARCHAR) END AS label
FROM a
