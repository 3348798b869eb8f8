-- ingest_bronze_all: reference statement for DuckDB over the raw inputs.
SELECT 'deals' AS table_name, CAST(count(*) AS BIGINT) AS source_rows, CAST(count(*) AS BIGINT) AS stored_rows, 'OK' AS status, CAST(CASE WHEN count(*) FILTER (WHERE transaction_id IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE customer_id IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE property_id IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE agent_id IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE city IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE deal_date IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE deal_price IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE commission_amount IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE payment_mode IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE deal_status IS NULL) > 0 THEN 1 ELSE 0 END AS INTEGER) AS null_columns, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT transaction_id FROM deals GROUP BY transaction_id HAVING count(*) > 1)) AS duplicate_keys FROM deals
UNION ALL SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS source_rows, CAST(count(*) AS BIGINT) AS stored_rows, 'OK' AS status, CAST(CASE WHEN count(*) FILTER (WHERE customer_id IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE age IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE home_city IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE segment IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE income_band IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE acquisition_channel IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE signup_date IS NULL) > 0 THEN 1 ELSE 0 END AS INTEGER) AS null_columns, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT customer_id FROM customers GROUP BY customer_id HAVING count(*) > 1)) AS duplicate_keys FROM customers
UNION ALL SELECT 'property_units' AS table_name, CAST(count(*) AS BIGINT) AS source_rows, CAST(count(*) AS BIGINT) AS stored_rows, 'OK' AS status, CAST(CASE WHEN count(*) FILTER (WHERE property_id IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE property_type IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE city IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE size_sqm IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE list_price IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE year_built IS NULL) > 0 THEN 1 ELSE 0 END AS INTEGER) AS null_columns, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT property_id FROM property_units GROUP BY property_id HAVING count(*) > 1)) AS duplicate_keys FROM property_units
UNION ALL SELECT 'agents' AS table_name, CAST(count(*) AS BIGINT) AS source_rows, CAST(count(*) AS BIGINT) AS stored_rows, 'OK' AS status, CAST(CASE WHEN count(*) FILTER (WHERE agent_id IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE agent_city IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE experience_years IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE base_commission_rate IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE agent_rating IS NULL) > 0 THEN 1 ELSE 0 END AS INTEGER) AS null_columns, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT agent_id FROM agents GROUP BY agent_id HAVING count(*) > 1)) AS duplicate_keys FROM agents
UNION ALL SELECT 'listings' AS table_name, CAST(count(*) AS BIGINT) AS source_rows, CAST(count(*) AS BIGINT) AS stored_rows, 'OK' AS status, CAST(CASE WHEN count(*) FILTER (WHERE listing_id IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE property_id IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE agent_id IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE listing_channel IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE listed_price IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE days_on_market IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE sold_flag IS NULL) > 0 THEN 1 ELSE 0 END AS INTEGER) AS null_columns, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT listing_id FROM listings GROUP BY listing_id HAVING count(*) > 1)) AS duplicate_keys FROM listings
UNION ALL SELECT 'interactions' AS table_name, CAST(count(*) AS BIGINT) AS source_rows, CAST(count(*) AS BIGINT) AS stored_rows, 'OK' AS status, CAST(CASE WHEN count(*) FILTER (WHERE interaction_id IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE customer_id IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE property_id IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE interaction_type IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE interaction_time IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE received_at IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE notes IS NULL) > 0 THEN 1 ELSE 0 END AS INTEGER) AS null_columns, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT interaction_id FROM interactions GROUP BY interaction_id HAVING count(*) > 1)) AS duplicate_keys FROM interactions
UNION ALL SELECT 'customer_monthly_metrics' AS table_name, CAST(count(*) AS BIGINT) AS source_rows, CAST(count(*) AS BIGINT) AS stored_rows, 'OK' AS status, CAST(CASE WHEN count(*) FILTER (WHERE customer_id IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE year_month IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE visits IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE inquiries IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE saved_listings IS NULL) > 0 THEN 1 ELSE 0 END AS INTEGER) AS null_columns, CAST(NULL AS BIGINT) AS duplicate_keys FROM customer_monthly_metrics
