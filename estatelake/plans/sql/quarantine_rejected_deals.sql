-- quarantine_rejected_deals: reference statement for DuckDB over the raw inputs.
SELECT * FROM (
  SELECT *, CASE WHEN transaction_id IS NULL THEN 'missing_transaction_id'
                 WHEN deal_date IS NULL THEN 'missing_deal_date'
                 WHEN deal_price IS NULL OR NOT deal_price > 0 THEN 'bad_deal_price'
                 WHEN commission_amount IS NULL OR NOT (commission_amount > 0 AND commission_amount < deal_price)
                   THEN 'bad_commission' END AS reason
  FROM deals) WHERE reason IS NOT NULL
