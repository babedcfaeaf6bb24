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
hw AS (SELECT cal.weekday_name, SUM(m.duration_s) / 3600.0 AS hours FROM m JOIN cal USING (meeting_date) GROUP BY 1),
bw AS (
  SELECT weekday_name, 8 * COUNT(*) FILTER (WHERE is_business_day = 1) AS baseline_hours
  FROM cal WHERE meeting_date <= (SELECT MAX(meeting_date) FROM m) GROUP BY 1
),
wvb AS (
  SELECT COALESCE(hw.weekday_name, bw.weekday_name) AS weekday_name, hw.hours, bw.baseline_hours
  FROM hw FULL OUTER JOIN bw ON hw.weekday_name = bw.weekday_name
)
SELECT CAST(NULLIF(list_position(['Domingo','Segunda-feira','Terça-feira','Quarta-feira','Quinta-feira','Sexta-feira','Sábado'], weekday_name), 0) AS INTEGER) AS weekday_pos, weekday_name, hours, baseline_hours FROM wvb
