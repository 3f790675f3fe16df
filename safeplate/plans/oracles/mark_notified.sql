SELECT DISTINCT recall_number FROM (
    SELECT recall_number FROM alert_ledger
    UNION ALL
    SELECT recall_number FROM fda_enforcement
    WHERE upper(classification) = 'CLASS I' AND recall_number NOT IN (SELECT recall_number FROM alert_ledger)
)
