SELECT MAX(meeting_id) AS max_id, CAST(MAX(begin_ts) AS DATE) + 1 AS resume_date FROM meetings
