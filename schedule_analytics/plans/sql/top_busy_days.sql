WITH d AS (
  SELECT CAST(begin_ts AS DATE) AS meeting_date, SUM(date_diff('second', begin_ts, end_ts)) AS seconds
  FROM meetings GROUP BY 1
)
SELECT CAST(rank AS INTEGER) AS rank, meeting_date, hours FROM (
  SELECT ROW_NUMBER() OVER (ORDER BY seconds DESC, meeting_date) AS rank, meeting_date, seconds / 3600.0 AS hours FROM d
) WHERE rank <= 10
