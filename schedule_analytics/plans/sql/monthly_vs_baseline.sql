WITH typed AS (
  SELECT
    CAST(try_strptime(data, '%d/%m/%Y') AS DATE) AS meeting_date,
    CAST(try_strptime(mes_referencia, '%d/%m/%Y') AS DATE) AS month_start,
    dia_da_semana AS weekday_name,
    TRY_CAST(dia_util AS INTEGER) AS is_business_day,
    TRY_CAST(feriado AS INTEGER) AS is_holiday,
    TRY_CAST(semana_do_ano AS INTEGER) AS week_of_year,
    TRY_CAST(mes AS INTEGER) AS month,
    TRY_CAST(ano AS INTEGER) AS year
  FROM calendar_feed
),
cal AS (
  SELECT DISTINCT * FROM typed
  WHERE meeting_date IS NOT NULL AND month_start IS NOT NULL AND is_business_day IS NOT NULL
),
m AS (
  SELECT meeting_id, begin_ts, end_ts, title, location,
         CAST(begin_ts AS DATE) AS meeting_date,
         date_diff('second', begin_ts, end_ts) AS duration_s
  FROM meetings
),
hm AS (SELECT cal.month_start, SUM(m.duration_s) / 3600.0 AS hours FROM m JOIN cal USING (meeting_date) GROUP BY 1),
bm AS (
  SELECT month_start, 8 * COUNT(*) FILTER (WHERE is_business_day = 1) AS baseline_hours
  FROM cal WHERE month_start <= (SELECT MAX(month_start) FROM hm) GROUP BY 1
),
mvb AS (
  SELECT COALESCE(hm.month_start, bm.month_start) AS month_start, hm.hours, bm.baseline_hours
  FROM hm FULL OUTER JOIN bm ON hm.month_start = bm.month_start
)
SELECT * FROM mvb
