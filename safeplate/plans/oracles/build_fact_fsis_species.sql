WITH species(pos, name) AS (
    VALUES (0, 'Beef'), (1, 'Mixed'), (2, 'Pork/Swine'), (3, 'Poultry/Chicken/Egg Products'),
           (4, 'Lamb/Sheep/Ovine/Goat'), (5, 'Siluriformes (Fish)'), (6, 'Turkey')
), years AS (SELECT range AS c FROM range(1, 14)),
grid AS (SELECT * FROM fsis_grid_cells WHERE file = 'fsis_species_2012_2024.xlsx'),
counts AS (SELECT "row", col, max(CASE WHEN is_number THEN TRY_CAST(TRY_CAST(text AS DOUBLE) AS BIGINT) END) AS n
           FROM grid GROUP BY 1, 2),
pounds AS (SELECT "row", col, max(CASE WHEN is_number AND TRY_CAST(text AS DOUBLE) > 0
                                       THEN TRY_CAST(TRY_CAST(text AS DOUBLE) AS BIGINT) END) AS lb
           FROM grid GROUP BY 1, 2)
SELECT CAST((y.c - 1) * 7 + s.pos + 1 AS BIGINT) AS fsis_species_key, CAST(2011 + y.c AS INTEGER) AS year,
       s.name AS species, coalesce(c.n, 0) AS recall_count,
       CASE WHEN p.lb > 0 THEN p.lb END AS pounds_recalled
FROM years y CROSS JOIN species s
LEFT JOIN counts c ON c."row" = 3 + s.pos AND c.col = y.c
LEFT JOIN pounds p ON p."row" = 13 + s.pos AND p.col = y.c
