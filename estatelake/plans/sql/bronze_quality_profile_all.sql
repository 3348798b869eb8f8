-- bronze_quality_profile_all: reference statement for DuckDB over the raw inputs.
SELECT 'deals' AS table_name, 'transaction_id' AS column_name, CAST(count(*) FILTER (WHERE transaction_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT transaction_id FROM deals GROUP BY transaction_id HAVING count(*) > 1)) AS duplicate_keys FROM deals
UNION ALL SELECT 'deals' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT transaction_id FROM deals GROUP BY transaction_id HAVING count(*) > 1)) AS duplicate_keys FROM deals
UNION ALL SELECT 'deals' AS table_name, 'property_id' AS column_name, CAST(count(*) FILTER (WHERE property_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT transaction_id FROM deals GROUP BY transaction_id HAVING count(*) > 1)) AS duplicate_keys FROM deals
UNION ALL SELECT 'deals' AS table_name, 'agent_id' AS column_name, CAST(count(*) FILTER (WHERE agent_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT transaction_id FROM deals GROUP BY transaction_id HAVING count(*) > 1)) AS duplicate_keys FROM deals
UNION ALL SELECT 'deals' AS table_name, 'city' AS column_name, CAST(count(*) FILTER (WHERE city IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT transaction_id FROM deals GROUP BY transaction_id HAVING count(*) > 1)) AS duplicate_keys FROM deals
UNION ALL SELECT 'deals' AS table_name, 'deal_date' AS column_name, CAST(count(*) FILTER (WHERE deal_date IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT transaction_id FROM deals GROUP BY transaction_id HAVING count(*) > 1)) AS duplicate_keys FROM deals
UNION ALL SELECT 'deals' AS table_name, 'deal_price' AS column_name, CAST(count(*) FILTER (WHERE deal_price IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT transaction_id FROM deals GROUP BY transaction_id HAVING count(*) > 1)) AS duplicate_keys FROM deals
UNION ALL SELECT 'deals' AS table_name, 'commission_amount' AS column_name, CAST(count(*) FILTER (WHERE commission_amount IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT transaction_id FROM deals GROUP BY transaction_id HAVING count(*) > 1)) AS duplicate_keys FROM deals
UNION ALL SELECT 'deals' AS table_name, 'payment_mode' AS column_name, CAST(count(*) FILTER (WHERE payment_mode IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT transaction_id FROM deals GROUP BY transaction_id HAVING count(*) > 1)) AS duplicate_keys FROM deals
UNION ALL SELECT 'deals' AS table_name, 'deal_status' AS column_name, CAST(count(*) FILTER (WHERE deal_status IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT transaction_id FROM deals GROUP BY transaction_id HAVING count(*) > 1)) AS duplicate_keys FROM deals
UNION ALL SELECT 'customers' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT customer_id FROM customers GROUP BY customer_id HAVING count(*) > 1)) AS duplicate_keys FROM customers
UNION ALL SELECT 'customers' AS table_name, 'age' AS column_name, CAST(count(*) FILTER (WHERE age IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT customer_id FROM customers GROUP BY customer_id HAVING count(*) > 1)) AS duplicate_keys FROM customers
UNION ALL SELECT 'customers' AS table_name, 'home_city' AS column_name, CAST(count(*) FILTER (WHERE home_city IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT customer_id FROM customers GROUP BY customer_id HAVING count(*) > 1)) AS duplicate_keys FROM customers
UNION ALL SELECT 'customers' AS table_name, 'segment' AS column_name, CAST(count(*) FILTER (WHERE segment IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT customer_id FROM customers GROUP BY customer_id HAVING count(*) > 1)) AS duplicate_keys FROM customers
UNION ALL SELECT 'customers' AS table_name, 'income_band' AS column_name, CAST(count(*) FILTER (WHERE income_band IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT customer_id FROM customers GROUP BY customer_id HAVING count(*) > 1)) AS duplicate_keys FROM customers
UNION ALL SELECT 'customers' AS table_name, 'acquisition_channel' AS column_name, CAST(count(*) FILTER (WHERE acquisition_channel IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT customer_id FROM customers GROUP BY customer_id HAVING count(*) > 1)) AS duplicate_keys FROM customers
UNION ALL SELECT 'customers' AS table_name, 'signup_date' AS column_name, CAST(count(*) FILTER (WHERE signup_date IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT customer_id FROM customers GROUP BY customer_id HAVING count(*) > 1)) AS duplicate_keys FROM customers
UNION ALL SELECT 'property_units' AS table_name, 'property_id' AS column_name, CAST(count(*) FILTER (WHERE property_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT property_id FROM property_units GROUP BY property_id HAVING count(*) > 1)) AS duplicate_keys FROM property_units
UNION ALL SELECT 'property_units' AS table_name, 'property_type' AS column_name, CAST(count(*) FILTER (WHERE property_type IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT property_id FROM property_units GROUP BY property_id HAVING count(*) > 1)) AS duplicate_keys FROM property_units
UNION ALL SELECT 'property_units' AS table_name, 'city' AS column_name, CAST(count(*) FILTER (WHERE city IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT property_id FROM property_units GROUP BY property_id HAVING count(*) > 1)) AS duplicate_keys FROM property_units
UNION ALL SELECT 'property_units' AS table_name, 'size_sqm' AS column_name, CAST(count(*) FILTER (WHERE size_sqm IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT property_id FROM property_units GROUP BY property_id HAVING count(*) > 1)) AS duplicate_keys FROM property_units
UNION ALL SELECT 'property_units' AS table_name, 'list_price' AS column_name, CAST(count(*) FILTER (WHERE list_price IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT property_id FROM property_units GROUP BY property_id HAVING count(*) > 1)) AS duplicate_keys FROM property_units
UNION ALL SELECT 'property_units' AS table_name, 'year_built' AS column_name, CAST(count(*) FILTER (WHERE year_built IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT property_id FROM property_units GROUP BY property_id HAVING count(*) > 1)) AS duplicate_keys FROM property_units
UNION ALL SELECT 'agents' AS table_name, 'agent_id' AS column_name, CAST(count(*) FILTER (WHERE agent_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT agent_id FROM agents GROUP BY agent_id HAVING count(*) > 1)) AS duplicate_keys FROM agents
UNION ALL SELECT 'agents' AS table_name, 'agent_city' AS column_name, CAST(count(*) FILTER (WHERE agent_city IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT agent_id FROM agents GROUP BY agent_id HAVING count(*) > 1)) AS duplicate_keys FROM agents
UNION ALL SELECT 'agents' AS table_name, 'experience_years' AS column_name, CAST(count(*) FILTER (WHERE experience_years IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT agent_id FROM agents GROUP BY agent_id HAVING count(*) > 1)) AS duplicate_keys FROM agents
UNION ALL SELECT 'agents' AS table_name, 'base_commission_rate' AS column_name, CAST(count(*) FILTER (WHERE base_commission_rate IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT agent_id FROM agents GROUP BY agent_id HAVING count(*) > 1)) AS duplicate_keys FROM agents
UNION ALL SELECT 'agents' AS table_name, 'agent_rating' AS column_name, CAST(count(*) FILTER (WHERE agent_rating IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT agent_id FROM agents GROUP BY agent_id HAVING count(*) > 1)) AS duplicate_keys FROM agents
UNION ALL SELECT 'listings' AS table_name, 'listing_id' AS column_name, CAST(count(*) FILTER (WHERE listing_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT listing_id FROM listings GROUP BY listing_id HAVING count(*) > 1)) AS duplicate_keys FROM listings
UNION ALL SELECT 'listings' AS table_name, 'property_id' AS column_name, CAST(count(*) FILTER (WHERE property_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT listing_id FROM listings GROUP BY listing_id HAVING count(*) > 1)) AS duplicate_keys FROM listings
UNION ALL SELECT 'listings' AS table_name, 'agent_id' AS column_name, CAST(count(*) FILTER (WHERE agent_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT listing_id FROM listings GROUP BY listing_id HAVING count(*) > 1)) AS duplicate_keys FROM listings
UNION ALL SELECT 'listings' AS table_name, 'listing_channel' AS column_name, CAST(count(*) FILTER (WHERE listing_channel IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT listing_id FROM listings GROUP BY listing_id HAVING count(*) > 1)) AS duplicate_keys FROM listings
UNION ALL SELECT 'listings' AS table_name, 'listed_price' AS column_name, CAST(count(*) FILTER (WHERE listed_price IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT listing_id FROM listings GROUP BY listing_id HAVING count(*) > 1)) AS duplicate_keys FROM listings
UNION ALL SELECT 'listings' AS table_name, 'days_on_market' AS column_name, CAST(count(*) FILTER (WHERE days_on_market IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT listing_id FROM listings GROUP BY listing_id HAVING count(*) > 1)) AS duplicate_keys FROM listings
UNION ALL SELECT 'listings' AS table_name, 'sold_flag' AS column_name, CAST(count(*) FILTER (WHERE sold_flag IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT listing_id FROM listings GROUP BY listing_id HAVING count(*) > 1)) AS duplicate_keys FROM listings
UNION ALL SELECT 'interactions' AS table_name, 'interaction_id' AS column_name, CAST(count(*) FILTER (WHERE interaction_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT interaction_id FROM interactions GROUP BY interaction_id HAVING count(*) > 1)) AS duplicate_keys FROM interactions
UNION ALL SELECT 'interactions' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT interaction_id FROM interactions GROUP BY interaction_id HAVING count(*) > 1)) AS duplicate_keys FROM interactions
UNION ALL SELECT 'interactions' AS table_name, 'property_id' AS column_name, CAST(count(*) FILTER (WHERE property_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT interaction_id FROM interactions GROUP BY interaction_id HAVING count(*) > 1)) AS duplicate_keys FROM interactions
UNION ALL SELECT 'interactions' AS table_name, 'interaction_type' AS column_name, CAST(count(*) FILTER (WHERE interaction_type IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT interaction_id FROM interactions GROUP BY interaction_id HAVING count(*) > 1)) AS duplicate_keys FROM interactions
UNION ALL SELECT 'interactions' AS table_name, 'interaction_time' AS column_name, CAST(count(*) FILTER (WHERE interaction_time IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT interaction_id FROM interactions GROUP BY interaction_id HAVING count(*) > 1)) AS duplicate_keys FROM interactions
UNION ALL SELECT 'interactions' AS table_name, 'received_at' AS column_name, CAST(count(*) FILTER (WHERE received_at IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT interaction_id FROM interactions GROUP BY interaction_id HAVING count(*) > 1)) AS duplicate_keys FROM interactions
UNION ALL SELECT 'interactions' AS table_name, 'notes' AS column_name, CAST(count(*) FILTER (WHERE notes IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT interaction_id FROM interactions GROUP BY interaction_id HAVING count(*) > 1)) AS duplicate_keys FROM interactions
UNION ALL SELECT 'customer_monthly_metrics' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, CAST(NULL AS BIGINT) AS duplicate_keys FROM customer_monthly_metrics
UNION ALL SELECT 'customer_monthly_metrics' AS table_name, 'year_month' AS column_name, CAST(count(*) FILTER (WHERE year_month IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, CAST(NULL AS BIGINT) AS duplicate_keys FROM customer_monthly_metrics
UNION ALL SELECT 'customer_monthly_metrics' AS table_name, 'visits' AS column_name, CAST(count(*) FILTER (WHERE visits IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, CAST(NULL AS BIGINT) AS duplicate_keys FROM customer_monthly_metrics
UNION ALL SELECT 'customer_monthly_metrics' AS table_name, 'inquiries' AS column_name, CAST(count(*) FILTER (WHERE inquiries IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, CAST(NULL AS BIGINT) AS duplicate_keys FROM customer_monthly_metrics
UNION ALL SELECT 'customer_monthly_metrics' AS table_name, 'saved_listings' AS column_name, CAST(count(*) FILTER (WHERE saved_listings IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, CAST(NULL AS BIGINT) AS duplicate_keys FROM customer_monthly_metrics
