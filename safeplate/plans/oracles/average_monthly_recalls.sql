WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY recall_number ORDER BY page_id, page_pos) AS rn
    FROM fda_enforcement
), fda AS (
    SELECT 'FDA' AS source, nullif(recall_number, '') AS recall_id,
           CAST(coalesce(coalesce(
            CASE WHEN regexp_full_match(substr(recall_initiation_date, 1, 10), '\d{8}') THEN CAST(try_strptime(substr(recall_initiation_date, 1, 10), '%Y%m%d') AS DATE) END,
            CASE WHEN regexp_full_match(substr(recall_initiation_date, 1, 10), '\d{4}-\d{1,2}-\d{1,2}') THEN CAST(try_strptime(substr(recall_initiation_date, 1, 10), '%Y-%m-%d') AS DATE) END,
            CASE WHEN regexp_full_match(substr(recall_initiation_date, 1, 10), '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(substr(recall_initiation_date, 1, 10), '%m/%d/%Y') AS DATE) END,
            CASE WHEN regexp_full_match(substr(recall_initiation_date, 1, 10), '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(substr(recall_initiation_date, 1, 10), '%d/%m/%Y') AS DATE) END),
                coalesce(
            CASE WHEN regexp_full_match(substr(report_date, 1, 10), '\d{8}') THEN CAST(try_strptime(substr(report_date, 1, 10), '%Y%m%d') AS DATE) END,
            CASE WHEN regexp_full_match(substr(report_date, 1, 10), '\d{4}-\d{1,2}-\d{1,2}') THEN CAST(try_strptime(substr(report_date, 1, 10), '%Y-%m-%d') AS DATE) END,
            CASE WHEN regexp_full_match(substr(report_date, 1, 10), '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(substr(report_date, 1, 10), '%m/%d/%Y') AS DATE) END,
            CASE WHEN regexp_full_match(substr(report_date, 1, 10), '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(substr(report_date, 1, 10), '%d/%m/%Y') AS DATE) END)) AS TIMESTAMP) AS recall_date,
           nullif(classification, '') AS class_text
    FROM ranked WHERE rn = 1 AND product_type = 'Food'
), fsis AS (
    SELECT 'FSIS' AS source, nullif(recall_number, '') AS recall_id, CAST(coalesce(
            CASE WHEN regexp_full_match(substr(open_date, 1, 10), '\d{8}') THEN CAST(try_strptime(substr(open_date, 1, 10), '%Y%m%d') AS DATE) END,
            CASE WHEN regexp_full_match(substr(open_date, 1, 10), '\d{4}-\d{1,2}-\d{1,2}') THEN CAST(try_strptime(substr(open_date, 1, 10), '%Y-%m-%d') AS DATE) END,
            CASE WHEN regexp_full_match(substr(open_date, 1, 10), '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(substr(open_date, 1, 10), '%m/%d/%Y') AS DATE) END,
            CASE WHEN regexp_full_match(substr(open_date, 1, 10), '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(substr(open_date, 1, 10), '%d/%m/%Y') AS DATE) END) AS TIMESTAMP) AS recall_date,
           nullif(class, '') AS class_text
    FROM fsis_recalls
), legacy AS (
    SELECT 'RASFF' AS source, nullif(reference, '') AS recall_id,
           CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(date, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(date, '%Y-%m-%d') END
               AS recall_date,
           nullif(type2, '') AS class_text, type
    FROM rasff_legacy
), current_layout AS (
    SELECT 'RASFF' AS source, nullif(reference, '') AS recall_id,
           CASE WHEN regexp_full_match(date, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(date, '%d-%m-%Y %H:%M:%S') END AS recall_date,
           nullif(classification, '') AS class_text, type
    FROM rasff_current
), rasff AS (
    SELECT source, recall_id, recall_date, class_text FROM legacy
    WHERE recall_date >= TIMESTAMP '2012-01-01' AND recall_date < TIMESTAMP '2021-01-01' AND lower(type) = 'food'
    UNION ALL
    SELECT source, recall_id, recall_date, class_text FROM current_layout
    WHERE recall_date >= TIMESTAMP '2021-01-01' AND lower(type) = 'food'
), uk_raw AS (
    SELECT notation, regexp_replace(trim(created), 'Z$', '') AS c,
           coalesce(list_reduce(
               list_prepend('Alert', list_transform(coalesce("type", []), lambda u:
                   CASE WHEN strpos(u, '/AA') > 0 THEN 'Allergy Alert'
                        WHEN strpos(u, '/PRIN') > 0 THEN 'Product Recall'
                        WHEN strpos(u, '/FAFA') > 0 THEN 'Food Alert For Action' END)),
               lambda acc, x: coalesce(x, acc)), 'Alert') AS alert_type
    FROM uk_alerts
), uk AS (
    SELECT 'UK_FSA' AS source, nullif(notation, '') AS recall_id,
           CASE WHEN regexp_full_match(c, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?')
                THEN try_strptime(substr(c, 1, 19), '%Y-%m-%dT%H:%M:%S')
                WHEN regexp_full_match(c, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(c, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(c, '\d{4}-\d{2}-\d{2}') THEN try_strptime(c, '%Y-%m-%d') END
               AS recall_date,
           alert_type AS class_text
    FROM uk_raw
), staged AS (
    SELECT *, CAST(year(recall_date) * 10000 + month(recall_date) * 100 + day(recall_date) AS INTEGER) AS date_key
    FROM (SELECT * FROM fda UNION ALL SELECT * FROM fsis UNION ALL SELECT * FROM rasff UNION ALL SELECT * FROM uk)
), dated AS (
    SELECT * FROM staged WHERE date_key BETWEEN 20120101 AND 20261231
), per AS (
    SELECT source, CAST(date_key // 10000 AS INTEGER) AS year, count(*) AS n FROM dated GROUP BY 1, 2
)
SELECT source, avg(n / 12.0) AS avg_monthly_recalls FROM per GROUP BY source
UNION ALL
SELECT 'ALL', avg(n / 12.0) FROM (SELECT year, sum(n) AS n FROM per GROUP BY year) HAVING count(*) > 0
