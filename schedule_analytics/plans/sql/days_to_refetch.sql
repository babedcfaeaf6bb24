WITH w AS (
  SELECT DISTINCT page_id, agenda, page_date, fetched_at, http_status, html IS NOT NULL AS has_body
  FROM agenda_pages WHERE page_date BETWEEN DATE '2024-12-21' AND DATE '2025-03-31'
),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY agenda, page_date ORDER BY fetched_at DESC, page_id DESC) AS rn FROM w
)
SELECT agenda, page_date, COUNT(DISTINCT page_id) AS failed,
       CAST(MAX(CASE WHEN rn = 1 THEN http_status END) AS INTEGER) AS last_status
FROM ranked
GROUP BY agenda, page_date
HAVING COUNT(*) FILTER (WHERE http_status = 200 AND has_body) = 0
