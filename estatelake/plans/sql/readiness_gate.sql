-- readiness_gate: reference statement for DuckDB over the raw inputs.
SELECT *, CASE WHEN duplicate_keys = 0 AND critical_nulls = 0 AND invalid_commissions = 0 AND future_dates = 0
                THEN 'PRODUCTION READY' ELSE 'NEEDS ATTENTION' END AS verdict
FROM (SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT transaction_id FROM fact GROUP BY transaction_id HAVING count(*) > 1)) AS duplicate_keys,
  (SELECT CAST(count(*) FILTER (WHERE transaction_id IS NULL OR customer_id IS NULL OR property_id IS NULL OR agent_id IS NULL) AS BIGINT) FROM fact) AS critical_nulls,
  (SELECT CAST(count(*) FILTER (WHERE commission_amount > deal_price) AS BIGINT) FROM fact) AS invalid_commissions,
  (SELECT CAST(count(*) FILTER (WHERE deal_date > current_date) AS BIGINT) FROM fact) AS future_dates)
