SELECT begin_ts, end_ts, title, location, COUNT(*) AS copies, COUNT(DISTINCT meeting_id) AS distinct_ids, MIN(meeting_id) AS min_id
FROM meetings GROUP BY begin_ts, end_ts, title, location HAVING COUNT(*) >= 2
