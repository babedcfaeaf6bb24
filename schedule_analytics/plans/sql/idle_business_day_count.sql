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
idle AS (
  SELECT DISTINCT meeting_date FROM cal
  WHERE meeting_date <= DATE '2024-12-31' AND is_business_day = 1
    AND meeting_date NOT IN (SELECT meeting_date FROM m)
)
SELECT COUNT(*) AS idle_days FROM idle
