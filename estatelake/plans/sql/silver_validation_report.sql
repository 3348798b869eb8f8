-- silver_validation_report: reference statement for DuckDB over the raw inputs.
SELECT total_rows, missing_customers, missing_properties, missing_agents,
  CAST(round(CAST(CAST((CAST(100.0 AS DOUBLE) - CAST(100.0 AS DOUBLE) * (missing_customers + missing_properties + missing_agents) / (CAST(3.0 AS DOUBLE) * CAST(total_rows AS DOUBLE))) AS VARCHAR) AS DECIMAL(38,24)), 2) AS DOUBLE) AS join_success,
  CAST(round(CAST(CAST((CAST(100.0 AS DOUBLE) - CAST(100.0 AS DOUBLE) * (missing_customers + missing_properties) / (CAST(3.0 AS DOUBLE) * CAST(total_rows AS DOUBLE))) AS VARCHAR) AS DECIMAL(38,24)), 2) AS DOUBLE) AS join_success_legacy,
  missing_listings, bronze_rows, CAST(round(CAST(CAST((CAST(100.0 AS DOUBLE) * (total_rows) / CAST((bronze_rows) AS DOUBLE)) AS VARCHAR) AS DECIMAL(38,24)), 2) AS DOUBLE) AS retention_pct,
  bronze_rows - total_rows AS rows_dropped, unmatched_rows, null_price_rows, critical_nulls, null_dates,
  duplicate_keys, invalid_commissions, future_dates, city_mismatches,
  CASE WHEN duplicate_keys = 0 AND critical_nulls = 0 AND invalid_commissions = 0 AND future_dates = 0
       THEN 'PRODUCTION READY' ELSE 'NEEDS ATTENTION' END AS verdict
FROM (SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM fact) AS total_rows,
  (SELECT CAST(count(*) FILTER (WHERE home_city IS NULL) AS BIGINT) FROM fact) AS missing_customers,
  (SELECT CAST(count(*) FILTER (WHERE property_type IS NULL) AS BIGINT) FROM fact) AS missing_properties,
  (SELECT CAST(count(*) FILTER (WHERE experience_level IS NULL) AS BIGINT) FROM fact) AS missing_agents,
  (SELECT CAST(count(*) FILTER (WHERE listing_channel IS NULL) AS BIGINT) FROM fact) AS missing_listings,
  (SELECT CAST(count(*) AS BIGINT) FROM deals) AS bronze_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT d.* FROM deals d WHERE d.transaction_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM fact f WHERE f.transaction_id = d.transaction_id))) AS unmatched_rows,
  (SELECT CAST(count(*) FILTER (WHERE deal_price IS NULL) AS BIGINT) FROM (SELECT d.* FROM deals d WHERE d.transaction_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM fact f WHERE f.transaction_id = d.transaction_id))) AS null_price_rows,
  (SELECT CAST(count(*) FILTER (WHERE transaction_id IS NULL OR customer_id IS NULL OR property_id IS NULL OR agent_id IS NULL) AS BIGINT) FROM fact) AS critical_nulls,
  (SELECT CAST(count(*) FILTER (WHERE deal_date IS NULL) AS BIGINT) FROM fact) AS null_dates,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT transaction_id FROM fact GROUP BY transaction_id HAVING count(*) > 1)) AS duplicate_keys,
  (SELECT CAST(count(*) FILTER (WHERE commission_amount > deal_price) AS BIGINT) FROM fact) AS invalid_commissions,
  (SELECT CAST(count(*) FILTER (WHERE deal_date > current_date) AS BIGINT) FROM fact) AS future_dates,
  (SELECT CAST(count(*) FILTER (WHERE city_variation_flag = 1) AS BIGINT) FROM fact) AS city_mismatches)
