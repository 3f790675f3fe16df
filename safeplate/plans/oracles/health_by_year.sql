WITH latest AS (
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
)
SELECT year, false AS is_total, count(*) AS outbreak_count, sum(illnesses) AS total_illnesses,
       sum(hospitalizations) AS total_hospitalizations, sum(deaths) AS total_deaths
FROM o WHERE year IS NOT NULL GROUP BY year
UNION ALL
SELECT NULL, true, count(*), sum(illnesses), sum(hospitalizations), sum(deaths) FROM o
