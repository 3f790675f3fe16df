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
           nullif(classification, '') AS class_text, CAST(NULL AS VARCHAR) AS risk, page_id, page_pos
    FROM ranked WHERE rn = 1 AND product_type = 'Food'
), fsis AS (
    SELECT 'FSIS' AS source, nullif(recall_number, '') AS recall_id, CAST(coalesce(
            CASE WHEN regexp_full_match(substr(open_date, 1, 10), '\d{8}') THEN CAST(try_strptime(substr(open_date, 1, 10), '%Y%m%d') AS DATE) END,
            CASE WHEN regexp_full_match(substr(open_date, 1, 10), '\d{4}-\d{1,2}-\d{1,2}') THEN CAST(try_strptime(substr(open_date, 1, 10), '%Y-%m-%d') AS DATE) END,
            CASE WHEN regexp_full_match(substr(open_date, 1, 10), '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(substr(open_date, 1, 10), '%m/%d/%Y') AS DATE) END,
            CASE WHEN regexp_full_match(substr(open_date, 1, 10), '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(substr(open_date, 1, 10), '%d/%m/%Y') AS DATE) END) AS TIMESTAMP) AS recall_date,
           nullif(class, '') AS class_text, CAST(NULL AS VARCHAR) AS risk
    FROM fsis_recalls
), legacy AS (
    SELECT 'RASFF' AS source, nullif(reference, '') AS recall_id,
           CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(date, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(date, '%Y-%m-%d') END
               AS recall_date,
           nullif(type2, '') AS class_text, type, CAST(NULL AS VARCHAR) AS risk
    FROM rasff_legacy
), current_layout AS (
    SELECT 'RASFF' AS source, nullif(reference, '') AS recall_id,
           CASE WHEN regexp_full_match(date, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(date, '%d-%m-%Y %H:%M:%S') END AS recall_date,
           nullif(classification, '') AS class_text, type, risk_decision AS risk
    FROM rasff_current
), legacy_kept AS (
    SELECT * FROM (SELECT l.*, x.recall_date AS d FROM rasff_legacy l JOIN legacy x ON x.recall_id = nullif(l.reference, ''))
    WHERE d >= TIMESTAMP '2012-01-01' AND d < TIMESTAMP '2021-01-01' AND lower(type) = 'food'
), current_kept AS (
    SELECT * FROM (SELECT c.*, x.recall_date AS d FROM rasff_current c
                   JOIN current_layout x ON x.recall_id = nullif(c.reference, ''))
    WHERE d >= TIMESTAMP '2021-01-01' AND lower(type) = 'food'
), rasff AS (
    SELECT source, recall_id, recall_date, class_text, risk FROM legacy
    WHERE recall_date >= TIMESTAMP '2012-01-01' AND recall_date < TIMESTAMP '2021-01-01' AND lower(type) = 'food'
    UNION ALL
    SELECT source, recall_id, recall_date, class_text, risk FROM current_layout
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
           alert_type AS class_text, CAST(NULL AS VARCHAR) AS risk
    FROM uk_raw
), staged AS (
    SELECT *, CAST(year(recall_date) * 10000 + month(recall_date) * 100 + day(recall_date) AS INTEGER) AS date_key
    FROM (SELECT source, recall_id, recall_date, class_text, risk FROM fda
          UNION ALL SELECT * FROM fsis UNION ALL SELECT * FROM rasff UNION ALL SELECT * FROM uk)
), dated AS (
    SELECT * FROM staged WHERE date_key BETWEEN 20120101 AND 20261231
), members AS (
    SELECT 'FDA' AS src, classification AS a, '' AS b, classification AS lvl, page_id, page_pos
    FROM ranked WHERE rn = 1 AND product_type = 'Food' AND classification IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'FSIS', class, '',
           CASE WHEN class IN ('1', '1.0') THEN 'Class I' WHEN class IN ('2', '2.0') THEN 'Class II'
                WHEN class IN ('3', '3.0') THEN 'Class III' ELSE class END, NULL, NULL
    FROM fsis_recalls WHERE class IS NOT NULL
), first_fda AS (
    SELECT lvl FROM members WHERE src = 'FDA' ORDER BY page_id, page_pos LIMIT 1
), us AS (
    SELECT DISTINCT src, a, b, lvl AS usa_class_level, CASE WHEN lvl = 'Class I' THEN 'High' WHEN lvl = 'Class II' THEN 'Medium' WHEN lvl = 'Class III' THEN 'Low' ELSE 'Unknown' END AS severity_level FROM members
), eu_pairs AS (
    SELECT DISTINCT coalesce(classification, 'unknown') AS t, coalesce(risk_decision, 'unknown') AS r FROM (
        SELECT type2 AS classification, NULL AS risk_decision FROM legacy_kept
        UNION ALL SELECT classification, risk_decision FROM current_kept)
), eu AS (
    SELECT 'RASFF' AS src, t AS a, r AS b, CAST(NULL AS VARCHAR) AS usa_class_level,
           coalesce(CASE WHEN lower(CASE WHEN r <> 'unknown' THEN r END) = 'serious' THEN 'High' WHEN lower(CASE WHEN r <> 'unknown' THEN r END) = 'potentially serious' THEN 'High' WHEN lower(CASE WHEN r <> 'unknown' THEN r END) = 'potential risk' THEN 'Medium' WHEN lower(CASE WHEN r <> 'unknown' THEN r END) = 'not serious' THEN 'Low' ELSE NULL END, CASE WHEN lower(trim(t)) = 'alert notification' THEN 'High' WHEN lower(trim(t)) = 'border rejection notification' THEN 'Medium' WHEN lower(trim(t)) = 'information notification for attention' THEN 'Medium' WHEN lower(trim(t)) = 'information notification for follow-up' THEN 'Medium' WHEN lower(trim(t)) = 'non-compliance notification' THEN 'Medium' WHEN lower(trim(t)) = 'alert' THEN 'High' WHEN lower(trim(t)) = 'border rejection' THEN 'Medium' WHEN lower(trim(t)) = 'information for attention' THEN 'Medium' WHEN lower(trim(t)) = 'information for follow-up' THEN 'Medium' WHEN lower(trim(t)) = 'information' THEN 'Low' WHEN lower(trim(t)) = 'news' THEN 'Low' ELSE NULL END, CASE WHEN strpos(lower(trim(t)), 'alert notification') > 0 OR strpos('alert notification', lower(trim(t))) > 0 THEN 'High' WHEN strpos(lower(trim(t)), 'border rejection notification') > 0 OR strpos('border rejection notification', lower(trim(t))) > 0 THEN 'Medium' WHEN strpos(lower(trim(t)), 'information notification for attention') > 0 OR strpos('information notification for attention', lower(trim(t))) > 0 THEN 'Medium' WHEN strpos(lower(trim(t)), 'information notification for follow-up') > 0 OR strpos('information notification for follow-up', lower(trim(t))) > 0 THEN 'Medium' WHEN strpos(lower(trim(t)), 'non-compliance notification') > 0 OR strpos('non-compliance notification', lower(trim(t))) > 0 THEN 'Medium' WHEN strpos(lower(trim(t)), 'alert') > 0 OR strpos('alert', lower(trim(t))) > 0 THEN 'High' WHEN strpos(lower(trim(t)), 'border rejection') > 0 OR strpos('border rejection', lower(trim(t))) > 0 THEN 'Medium' WHEN strpos(lower(trim(t)), 'information for attention') > 0 OR strpos('information for attention', lower(trim(t))) > 0 THEN 'Medium' WHEN strpos(lower(trim(t)), 'information for follow-up') > 0 OR strpos('information for follow-up', lower(trim(t))) > 0 THEN 'Medium' WHEN strpos(lower(trim(t)), 'information') > 0 OR strpos('information', lower(trim(t))) > 0 THEN 'Low' WHEN strpos(lower(trim(t)), 'news') > 0 OR strpos('news', lower(trim(t))) > 0 THEN 'Low' ELSE 'Unknown' END)
               AS severity_level
    FROM eu_pairs
), uk_members AS (
    SELECT DISTINCT 'UK_FSA' AS src, class_text AS a, '' AS b, CAST(NULL AS VARCHAR) AS usa_class_level,
           CASE WHEN class_text IN ('Allergy Alert', 'Product Recall', 'Food Alert For Action') THEN 'High' ELSE 'Medium' END AS severity_level
    FROM staged WHERE source = 'UK_FSA'
), dim AS (
    SELECT * FROM us UNION ALL SELECT * FROM eu UNION ALL SELECT * FROM uk_members
), fallback AS (
    SELECT f.lvl AS usa_class_level, CASE WHEN f.lvl = 'Class I' THEN 'High' WHEN f.lvl = 'Class II' THEN 'Medium' WHEN f.lvl = 'Class III' THEN 'Low' ELSE 'Unknown' END AS severity_level FROM first_fda f
), resolved AS (
    SELECT s.source, s.date_key,
           CASE WHEN d.src IS NULL THEN fb.usa_class_level ELSE d.usa_class_level END AS usa_class_level,
           CASE WHEN d.src IS NULL THEN fb.severity_level ELSE d.severity_level END AS severity_level
    FROM staged s
    CROSS JOIN fallback fb
    LEFT JOIN dim d ON d.src = s.source AND d.a = s.class_text
                   AND d.b = CASE WHEN s.source = 'RASFF' THEN coalesce(s.risk, 'unknown') ELSE '' END
), counts AS (
    SELECT source, usa_class_level, severity_level, count(*) AS record_count FROM resolved GROUP BY 1, 2, 3
)
SELECT source, usa_class_level, severity_level, record_count,
       CAST(round(100.0 * record_count / sum(record_count) OVER (PARTITION BY source), 2) AS DECIMAL(5, 2)) AS percentage
FROM counts
