WITH t AS (
    SELECT notation AS reference,
           coalesce(list_reduce(
               list_prepend('Alert', list_transform(coalesce("type", []), lambda u:
                   CASE WHEN strpos(u, '/AA') > 0 THEN 'Allergy Alert'
                        WHEN strpos(u, '/PRIN') > 0 THEN 'Product Recall'
                        WHEN strpos(u, '/FAFA') > 0 THEN 'Food Alert For Action' END)),
               lambda acc, x: coalesce(x, acc)), 'Alert') AS alert_type
    FROM uk_alerts
)
SELECT reference, alert_type,
       CASE WHEN alert_type IN ('Allergy Alert', 'Product Recall', 'Food Alert For Action') THEN 'High' ELSE 'Medium' END
           AS severity_level,
       CAST(CASE alert_type WHEN 'Allergy Alert' THEN 8 WHEN 'Product Recall' THEN 9
                            WHEN 'Food Alert For Action' THEN 10 ELSE 5 END AS INTEGER) AS severity_score
FROM t
