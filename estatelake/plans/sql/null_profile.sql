-- null_profile: reference statement for DuckDB over the raw inputs.
SELECT column_name, CAST(position AS INTEGER) AS position, CAST(null_count AS BIGINT) AS null_count FROM (
  SELECT 'transaction_id' AS column_name, 1 AS position, count(*) FILTER (WHERE transaction_id IS NULL) AS null_count FROM deals
  UNION ALL SELECT 'customer_id', 2, count(*) FILTER (WHERE customer_id IS NULL) FROM deals
  UNION ALL SELECT 'property_id', 3, count(*) FILTER (WHERE property_id IS NULL) FROM deals
  UNION ALL SELECT 'agent_id', 4, count(*) FILTER (WHERE agent_id IS NULL) FROM deals
  UNION ALL SELECT 'city', 5, count(*) FILTER (WHERE city IS NULL) FROM deals
  UNION ALL SELECT 'deal_date', 6, count(*) FILTER (WHERE deal_date IS NULL) FROM deals
  UNION ALL SELECT 'deal_price', 7, count(*) FILTER (WHERE deal_price IS NULL) FROM deals
  UNION ALL SELECT 'commission_amount', 8, count(*) FILTER (WHERE commission_amount IS NULL) FROM deals
  UNION ALL SELECT 'payment_mode', 9, count(*) FILTER (WHERE payment_mode IS NULL) FROM deals
  UNION ALL SELECT 'deal_status', 10, count(*) FILTER (WHERE deal_status IS NULL) FROM deals)
