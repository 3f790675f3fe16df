WITH a AS (
    SELECT report_number, TRY_CAST(trim(consumer.age) AS DOUBLE) AS age, lower(consumer.age_unit) AS unit
    FROM caers_reports
)
SELECT report_number,
       CASE WHEN age > 0 AND NOT isnan(age) AND NOT isinf(age) THEN CAST(trunc(
           CASE WHEN strpos(unit, 'month') > 0 THEN age / 12
                WHEN strpos(unit, 'day') > 0 THEN age / 365
                ELSE age END) AS INTEGER) END AS consumer_age
FROM a
