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
), fsis AS (
    SELECT recall_number,
           CASE WHEN class IN ('1', '1.0') THEN 'Class I' WHEN class IN ('2', '2.0') THEN 'Class II'
                WHEN class IN ('3', '3.0') THEN 'Class III' ELSE class END AS usa_class_level
    FROM fsis_recalls
), both_feeds AS (
    SELECT 'FDA' AS source, recall_number AS recall_id, classification AS usa_class_level FROM fda
    UNION ALL
    SELECT 'FSIS', recall_number, usa_class_level FROM fsis
)
SELECT source, recall_id, usa_class_level, CASE usa_class_level WHEN 'Class I' THEN 'High' WHEN 'Class II' THEN 'Medium' WHEN 'Class III' THEN 'Low'
                ELSE 'Unknown' END AS severity_level, CAST(CASE usa_class_level WHEN 'Class I' THEN 10 WHEN 'Class II' THEN 5 WHEN 'Class III' THEN 2 ELSE 0 END
                AS INTEGER) AS severity_score
FROM both_feeds
