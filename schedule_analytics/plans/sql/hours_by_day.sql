SELECT CAST(begin_ts AS DATE) AS meeting_date, SUM(date_diff('second', begin_ts, end_ts)) / 3600.0 AS hours
FROM meetings GROUP BY 1
