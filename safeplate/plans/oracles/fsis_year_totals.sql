WITH s AS (
    SELECT *, TRY_CAST(regexp_extract(file, '^fsis_summary_(\d{4})\.xlsx$', 1) AS INTEGER) AS year
    FROM fsis_grid_cells
), s2 AS (SELECT * FROM s WHERE year IN (2022, 2023, 2024)),
firstrow AS (
    SELECT year, min("row") AS r FROM s2
    WHERE col = 1 AND is_number AND TRY_CAST(text AS DOUBLE) > 0 GROUP BY year
)
SELECT f.year, 'FSIS' AS source, 'Summary Only' AS recall_category, 'Summary Only' AS recall_group,
       'Summary Only' AS recall_subgroup,
       max(CASE WHEN s2.col = 1 THEN TRY_CAST(TRY_CAST(s2.text AS DOUBLE) AS BIGINT) END) AS recall_count,
       max(CASE WHEN s2.col = 2 AND s2.is_number THEN TRY_CAST(TRY_CAST(s2.text AS DOUBLE) AS BIGINT) END)
           AS pounds_recalled
FROM firstrow f JOIN s2 ON s2.year = f.year AND s2."row" = f.r
GROUP BY f.year
