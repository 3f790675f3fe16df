SELECT f.recall_number,
       f.recall_number IN (SELECT recall_number FROM alert_ledger) AS is_notified,
       (SELECT count(DISTINCT recall_number) FROM alert_ledger) AS ledger_size
FROM (SELECT DISTINCT recall_number FROM fda_enforcement) f
