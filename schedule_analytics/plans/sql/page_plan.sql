WITH a AS (SELECT DISTINCT agenda FROM agenda_pages),
d AS (
  SELECT CAST(range AS DATE) AS page_date
  FROM range(TIMESTAMP '2024-12-21', TIMESTAMP '2025-04-01', INTERVAL 1 DAY)
)
SELECT a.agenda, d.page_date,
       'https://agendas.portal.invalid/' || a.agenda || '/' || strftime(d.page_date, '%Y-%m-%d') AS url
FROM a CROSS JOIN d
