WITH d AS (
  SELECT CAST(begin_ts AS DATE) AS meeting_date,
         MIN(hour(begin_ts + INTERVAL 30 MINUTE)) AS first_hour,
         MAX(hour(end_ts + INTERVAL 30 MINUTE)) AS last_hour
  FROM meetings GROUP BY 1
)
SELECT CAST(last_hour AS INTEGER) AS hour, COUNT(*) AS days FROM d GROUP BY 1
