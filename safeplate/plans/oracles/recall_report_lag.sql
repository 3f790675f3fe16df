WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY recall_number ORDER BY page_id, page_pos) AS rn
    FROM fda_enforcement
), fda AS (
    SELECT *, coalesce(
        CASE WHEN regexp_full_match(substr(recall_initiation_date, 1, 10), '\d{8}') THEN CAST(try_strptime(substr(recall_initiation_date, 1, 10), '%Y%m%d') AS DATE) END,
        CASE WHEN regexp_full_match(substr(recall_initiation_date, 1, 10), '\d{4}-\d{1,2}-\d{1,2}') THEN CAST(try_strptime(substr(recall_initiation_date, 1, 10), '%Y-%m-%d') AS DATE) END,
        CASE WHEN regexp_full_match(substr(recall_initiation_date, 1, 10), '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(substr(recall_initiation_date, 1, 10), '%m/%d/%Y') AS DATE) END,
        CASE WHEN regexp_full_match(substr(recall_initiation_date, 1, 10), '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(substr(recall_initiation_date, 1, 10), '%d/%m/%Y') AS DATE) END) AS init_date, coalesce(
        CASE WHEN regexp_full_match(substr(report_date, 1, 10), '\d{8}') THEN CAST(try_strptime(substr(report_date, 1, 10), '%Y%m%d') AS DATE) END,
        CASE WHEN regexp_full_match(substr(report_date, 1, 10), '\d{4}-\d{1,2}-\d{1,2}') THEN CAST(try_strptime(substr(report_date, 1, 10), '%Y-%m-%d') AS DATE) END,
        CASE WHEN regexp_full_match(substr(report_date, 1, 10), '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(substr(report_date, 1, 10), '%m/%d/%Y') AS DATE) END,
        CASE WHEN regexp_full_match(substr(report_date, 1, 10), '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(substr(report_date, 1, 10), '%d/%m/%Y') AS DATE) END) AS rep_date
    FROM ranked WHERE rn = 1 AND product_type = 'Food'
)
SELECT year(init_date) AS year, classification, count(*) AS records,
       avg(date_diff('day', init_date, rep_date)) AS mean_lag_days,
       CAST(max(date_diff('day', init_date, rep_date)) AS INTEGER) AS max_lag_days
FROM fda WHERE init_date IS NOT NULL AND rep_date IS NOT NULL
GROUP BY 1, 2
