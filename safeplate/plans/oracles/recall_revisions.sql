WITH listing AS (
    SELECT DISTINCT ON (page_id, page_pos) recall_number, product_type, classification, report_date, page_id, page_pos
    FROM fda_enforcement
), ordered AS (
    SELECT *, row_number() OVER w AS place, lag(classification) OVER w AS last_class, lag(report_date) OVER w AS last_report,
           first_value(product_type) OVER w AS first_type
    FROM listing WINDOW w AS (PARTITION BY recall_number ORDER BY page_id, page_pos)
), started AS (
    SELECT * FROM ordered
    WHERE first_type = 'Food'
      AND (place = 1 OR classification IS DISTINCT FROM last_class OR report_date IS DISTINCT FROM last_report)
)
SELECT recall_number, CAST(row_number() OVER w AS INTEGER) AS version, classification,
       lag(classification) OVER w AS previous_classification, report_date, page_id, page_pos,
       row_number() OVER w = count(*) OVER (PARTITION BY recall_number) AS is_current
FROM started WINDOW w AS (PARTITION BY recall_number ORDER BY page_id, page_pos)
