WITH f AS (
    SELECT *, coalesce(
        CASE WHEN regexp_full_match(substr(open_date, 1, 10), '\d{8}') THEN CAST(try_strptime(substr(open_date, 1, 10), '%Y%m%d') AS DATE) END,
        CASE WHEN regexp_full_match(substr(open_date, 1, 10), '\d{4}-\d{1,2}-\d{1,2}') THEN CAST(try_strptime(substr(open_date, 1, 10), '%Y-%m-%d') AS DATE) END,
        CASE WHEN regexp_full_match(substr(open_date, 1, 10), '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(substr(open_date, 1, 10), '%m/%d/%Y') AS DATE) END,
        CASE WHEN regexp_full_match(substr(open_date, 1, 10), '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(substr(open_date, 1, 10), '%d/%m/%Y') AS DATE) END) AS recall_date,
           CASE WHEN class IN ('1', '1.0') THEN 'Class I' WHEN class IN ('2', '2.0') THEN 'Class II'
                WHEN class IN ('3', '3.0') THEN 'Class III' ELSE class END AS usa_class_level
    FROM fsis_recalls
)
SELECT recall_number, recall_date,
       CAST(year(recall_date) * 10000 + month(recall_date) * 100 + day(recall_date) AS INTEGER) AS date_key,
       class AS original_class, usa_class_level, CASE usa_class_level WHEN 'Class I' THEN 'High' WHEN 'Class II' THEN 'Medium' WHEN 'Class III' THEN 'Low'
                ELSE 'Unknown' END AS severity_level, CAST(CASE usa_class_level WHEN 'Class I' THEN 10 WHEN 'Class II' THEN 5 WHEN 'Class III' THEN 2 ELSE 0 END
                AS INTEGER) AS severity_score,
       substr(product, 1, 200) AS product, species, problem_type
FROM f
