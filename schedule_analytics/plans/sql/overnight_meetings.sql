SELECT meeting_id, begin_ts, end_ts, date_diff('second', begin_ts, end_ts) / 3600.0 AS hours
FROM meetings WHERE end_ts < begin_ts
