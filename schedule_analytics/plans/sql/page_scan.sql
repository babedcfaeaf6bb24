WITH ok AS (
  SELECT DISTINCT page_id, agenda, page_date, fetched_at, html FROM agenda_pages
  WHERE http_status = 200 AND html IS NOT NULL
    AND page_date BETWEEN DATE '2024-12-21' AND DATE '2025-03-31'
),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY agenda, page_date ORDER BY fetched_at DESC, page_id DESC) AS rn FROM ok
)
SELECT agenda, page_date, page_id, html FROM ranked WHERE rn = 1
