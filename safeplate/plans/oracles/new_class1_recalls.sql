SELECT recall_number, classification, product_description, reason_for_recall, recalling_firm,
       distribution_pattern, report_date, page_id, page_pos
FROM fda_enforcement
WHERE upper(classification) = 'CLASS I'
  AND recall_number NOT IN (SELECT recall_number FROM alert_ledger)
