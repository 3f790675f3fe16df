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
           nullif(type2, '') AS class_text, type, subject
    FROM rasff_legacy
), current_layout AS (
    SELECT 'RASFF' AS source, nullif(reference, '') AS recall_id,
           CASE WHEN regexp_full_match(date, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(date, '%d-%m-%Y %H:%M:%S') END AS recall_date,
           nullif(classification, '') AS class_text, type, subject
    FROM rasff_current
), rasff AS (
    SELECT source, recall_id, recall_date, class_text, subject FROM legacy
    WHERE recall_date >= TIMESTAMP '2012-01-01' AND recall_date < TIMESTAMP '2021-01-01' AND lower(type) = 'food'
    UNION ALL
    SELECT source, recall_id, recall_date, class_text, subject FROM current_layout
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
    FROM (SELECT * FROM fda UNION ALL SELECT * FROM fsis
          UNION ALL SELECT source, recall_id, recall_date, class_text FROM rasff UNION ALL SELECT * FROM uk)
), dated AS (
    SELECT * FROM staged WHERE date_key BETWEEN 20120101 AND 20261231
), latest AS (
    SELECT max(snapshot) AS snapshot FROM cdc_outbreaks
    WHERE starts_with(snapshot, 'cdc_nors_') AND strpos(snapshot, 'validation') = 0
), typed AS (
    SELECT c.*, TRY_CAST(trim(year) AS INTEGER) AS y,
           coalesce(TRY_CAST(trim(month) AS INTEGER), 1) AS m
    FROM cdc_outbreaks c JOIN latest l ON c.snapshot = l.snapshot
    WHERE primary_mode = 'Food'
), o AS (
    SELECT cdcid AS outbreak_id, y AS year, m AS month,
           CASE WHEN y IS NOT NULL AND y <> 0 THEN CAST(y * 10000 + m * 100 + 1 AS INTEGER) END AS date_key,
           state,
           coalesce(TRY_CAST(trim(illnesses) AS BIGINT), 0) AS illnesses,
           coalesce(TRY_CAST(trim(hospitalizations) AS BIGINT), 0) AS hospitalizations,
           coalesce(TRY_CAST(trim(deaths) AS BIGINT), 0) AS deaths,
           etiology AS pathogen, substr(serotype_or_genotype, 1, 200) AS serotype,
           substr(food_vehicle, 1, 200) AS food_vehicle, substr(ifsac_category, 1, 200) AS ifsac_category,
           substr(setting, 1, 200) AS setting, substr(primary_mode, 1, 100) AS primary_mode
    FROM typed
), fda_rows AS (
    SELECT * FROM ranked WHERE rn = 1 AND product_type = 'Food'
), uk_products AS (
    SELECT substr(nullif(coalesce(nullif(product_details[1].product_name, ''), short_title), ''), 1, 200) AS t
    FROM uk_alerts
), products AS (
    SELECT 'FDA' AS s, substr(product_description, 1, 200) AS t FROM fda_rows
    WHERE product_description IS NOT NULL AND product_description <> ''
    UNION SELECT 'FSIS', substr(nullif(product, ''), 1, 200) FROM fsis_recalls
    UNION SELECT 'RASFF', substr(subject, 1, 200) FROM rasff WHERE subject IS NOT NULL AND subject <> ''
    UNION SELECT 'UK_FSA', t FROM uk_products WHERE t IS NOT NULL
), levels AS (
    SELECT classification AS lvl FROM fda_rows
    UNION SELECT CASE WHEN class IN ('1', '1.0') THEN 'Class I' WHEN class IN ('2', '2.0') THEN 'Class II'
                      WHEN class IN ('3', '3.0') THEN 'Class III' ELSE class END FROM fsis_recalls
)
SELECT (SELECT count(*) FROM staged) AS total_recalls,
       (SELECT count(*) FROM o) AS total_outbreaks,
       (SELECT count(DISTINCT state) FROM fda_rows WHERE state <> '' AND strpos(state, ',') = 0) AS unique_states,
       (SELECT count(DISTINCT substr(recalling_firm, 1, 200)) FROM fda_rows
        WHERE recalling_firm IS NOT NULL AND substr(recalling_firm, 1, 200) NOT IN ('', 'nan')) AS unique_companies,
       (SELECT count(*) FROM products) AS unique_products,
       (SELECT count(lvl) FROM levels) AS classification_levels
