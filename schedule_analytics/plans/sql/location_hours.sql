SELECT location, SUM(date_diff('second', begin_ts, end_ts)) / 3600.0 AS hours, COUNT(*) AS meetings
FROM meetings WHERE location IS NOT NULL GROUP BY location
