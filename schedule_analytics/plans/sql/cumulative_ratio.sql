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
daily AS (SELECT meeting_date, SUM(duration_s) AS seconds FROM m GROUP BY 1),
cwh AS (
  SELECT cal.*, daily.seconds / 3600.0 AS hours
  FROM cal LEFT JOIN daily USING (meeting_date)
  WHERE cal.meeting_date <= DATE '2024-12-31'
),
cum AS (
  SELECT meeting_date, COALESCE(hours, 0) AS hours, is_business_day,
         SUM(COALESCE(hours, 0)) OVER (ORDER BY meeting_date) AS cum_hours,
         8 * SUM(CASE WHEN is_business_day = 1 THEN 1 ELSE 0 END) OVER (ORDER BY meeting_date) AS cum_baseline_hours
  FROM cwh
)
SELECT meeting_date, CASE WHEN cum_baseline_hours = 0 THEN NULL ELSE cum_hours / cum_baseline_hours END AS ratio FROM cum
