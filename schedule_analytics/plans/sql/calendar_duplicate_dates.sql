WITH typed AS (  SELECT
    CAST(try_strptime(data, '%d/%m/%Y') AS DATE) AS meeting_date,
    CAST(try_strptime(mes_referencia, '%d/%m/%Y') AS DATE) AS month_start,
    dia_da_semana AS weekday_name,
    TRY_CAST(dia_util AS INTEGER) AS is_business_day,
    TRY_CAST(feriado AS INTEGER) AS is_holiday,
    TRY_CAST(semana_do_ano AS INTEGER) AS week_of_year,
    TRY_CAST(mes AS INTEGER) AS month,
    TRY_CAST(ano AS INTEGER) AS year
  FROM calendar_feed
  WHERE try_strptime(data, '%d/%m/%Y') IS NOT NULL AND try_strptime(mes_referencia, '%d/%m/%Y') IS NOT NULL
    AND TRY_CAST(dia_util AS INTEGER) IS NOT NULL)
SELECT meeting_date, COUNT(*) AS copies, COUNT(DISTINCT (meeting_date, month_start, weekday_name, is_business_day, is_holiday, week_of_year, month, year)) AS variants
FROM typed GROUP BY meeting_date HAVING COUNT(*) > 1
