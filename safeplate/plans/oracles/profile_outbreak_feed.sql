WITH latest AS (
    SELECT max(snapshot) AS snapshot FROM cdc_outbreaks
    WHERE starts_with(snapshot, 'cdc_nors_') AND strpos(snapshot, 'validation') = 0
), r AS (SELECT c.* FROM cdc_outbreaks c JOIN latest l ON c.snapshot = l.snapshot),
y AS (SELECT TRY_CAST(trim(year) AS INTEGER) AS y FROM r)
SELECT 'rows' AS metric, CAST(count(*) AS BIGINT) AS value FROM r
UNION ALL SELECT 'min_year', CAST(min(y) AS BIGINT) FROM y
UNION ALL SELECT 'max_year', CAST(max(y) AS BIGINT) FROM y
UNION ALL SELECT 'distinct_states', CAST(count(DISTINCT state) AS BIGINT) FROM r
UNION ALL SELECT 'total_illnesses', CAST(sum(TRY_CAST(trim(illnesses) AS DOUBLE)) AS BIGINT) FROM r
UNION ALL SELECT 'total_hospitalizations', CAST(sum(TRY_CAST(trim(hospitalizations) AS DOUBLE)) AS BIGINT) FROM r
UNION ALL SELECT 'total_deaths', CAST(sum(TRY_CAST(trim(deaths) AS DOUBLE)) AS BIGINT) FROM r
UNION ALL SELECT 'rows_year_' || CAST(y AS VARCHAR), CAST(count(*) AS BIGINT) FROM y WHERE y IS NOT NULL GROUP BY y
