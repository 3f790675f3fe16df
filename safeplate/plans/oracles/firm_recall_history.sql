WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY recall_number ORDER BY page_id, page_pos) AS rn
    FROM fda_enforcement
), kept AS (
    SELECT *, coalesce(coalesce(
        CASE WHEN regexp_full_match(substr(recall_initiation_date, 1, 10), '\d{8}') THEN CAST(try_strptime(substr(recall_initiation_date, 1, 10), '%Y%m%d') AS DATE) END,
        CASE WHEN regexp_full_match(substr(recall_initiation_date, 1, 10), '\d{4}-\d{1,2}-\d{1,2}') THEN CAST(try_strptime(substr(recall_initiation_date, 1, 10), '%Y-%m-%d') AS DATE) END,
        CASE WHEN regexp_full_match(substr(recall_initiation_date, 1, 10), '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(substr(recall_initiation_date, 1, 10), '%m/%d/%Y') AS DATE) END,
        CASE WHEN regexp_full_match(substr(recall_initiation_date, 1, 10), '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(substr(recall_initiation_date, 1, 10), '%d/%m/%Y') AS DATE) END),
        coalesce(
        CASE WHEN regexp_full_match(substr(report_date, 1, 10), '\d{8}') THEN CAST(try_strptime(substr(report_date, 1, 10), '%Y%m%d') AS DATE) END,
        CASE WHEN regexp_full_match(substr(report_date, 1, 10), '\d{4}-\d{1,2}-\d{1,2}') THEN CAST(try_strptime(substr(report_date, 1, 10), '%Y-%m-%d') AS DATE) END,
        CASE WHEN regexp_full_match(substr(report_date, 1, 10), '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(substr(report_date, 1, 10), '%m/%d/%Y') AS DATE) END,
        CASE WHEN regexp_full_match(substr(report_date, 1, 10), '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(substr(report_date, 1, 10), '%d/%m/%Y') AS DATE) END)) AS recall_date
    FROM ranked WHERE rn = 1 AND product_type = 'Food'
), fda AS (
    SELECT *, CAST(year(recall_date) * 10000 + month(recall_date) * 100 + day(recall_date) AS INTEGER) AS date_key
    FROM kept
)
SELECT substr(recalling_firm, 1, 200) AS company_name, count(*) AS recalls, count(DISTINCT event_id) AS events,
       count(*) FILTER (WHERE classification = 'Class I') AS class1_recalls,
       min(recall_date) AS first_recall_date, max(recall_date) AS last_recall_date
FROM fda
WHERE recalling_firm IS NOT NULL AND substr(recalling_firm, 1, 200) NOT IN ('', 'nan')
GROUP BY 1
