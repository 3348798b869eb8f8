-- refresh_all_layers: reference statement for DuckDB over the raw inputs.
SELECT 'bronze' AS layer, 'bronze_deals' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM deals) AS row_count
UNION ALL SELECT 'bronze' AS layer, 'bronze_customers' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM customers) AS row_count
UNION ALL SELECT 'bronze' AS layer, 'bronze_property_units' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM property_units) AS row_count
UNION ALL SELECT 'bronze' AS layer, 'bronze_agents' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM agents) AS row_count
UNION ALL SELECT 'bronze' AS layer, 'bronze_listings' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM listings) AS row_count
UNION ALL SELECT 'bronze' AS layer, 'bronze_interactions' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM interactions) AS row_count
UNION ALL SELECT 'bronze' AS layer, 'bronze_customer_monthly_metrics' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM customer_monthly_metrics) AS row_count
UNION ALL SELECT 'silver', 'silver_customers', (SELECT CAST(count(*) AS BIGINT) FROM clean_customers)
UNION ALL SELECT 'silver', 'silver_properties', (SELECT CAST(count(*) AS BIGINT) FROM clean_property_units)
UNION ALL SELECT 'silver', 'silver_agents', (SELECT CAST(count(*) AS BIGINT) FROM clean_agents)
UNION ALL SELECT 'silver', 'silver_listings', (SELECT CAST(count(*) AS BIGINT) FROM clean_listings)
UNION ALL SELECT 'silver', 'silver_real_estate_fact', (SELECT CAST(count(*) AS BIGINT) FROM fact)
UNION ALL SELECT 'gold', 'total_revenue_by_city', (SELECT CAST(count(*) AS BIGINT) FROM (SELECT city FROM fact GROUP BY city))
UNION ALL SELECT 'gold', 'monthly_property_sales_trend', (SELECT CAST(count(*) AS BIGINT) FROM (SELECT year_month FROM fact GROUP BY year_month))
UNION ALL SELECT 'gold', 'top_performing_agents', (SELECT CAST(count(*) AS BIGINT) FROM (SELECT agent_id FROM fact GROUP BY agent_id))
UNION ALL SELECT 'gold', 'most_expensive_properties_sold', (SELECT CAST(count(*) AS BIGINT) FROM (SELECT * FROM fact LIMIT 10))
UNION ALL SELECT 'gold', 'average_price_by_property_type', (SELECT CAST(count(*) AS BIGINT) FROM (SELECT property_type FROM fact GROUP BY property_type))
UNION ALL SELECT 'gold', 'customer_purchase_frequency', (SELECT CAST(count(*) AS BIGINT) FROM (SELECT customer_id FROM fact GROUP BY customer_id))
UNION ALL SELECT 'gold', 'property_demand_by_location', (SELECT CAST(count(*) AS BIGINT) FROM (SELECT city FROM fact GROUP BY city))
UNION ALL SELECT 'gold', 'repeat_vs_new_customers', (SELECT CAST(count(*) AS BIGINT) FROM (SELECT customer_id FROM fact GROUP BY customer_id))
UNION ALL SELECT 'gold', 'running_total_revenue', (SELECT CAST(count(*) AS BIGINT) FROM fact)
UNION ALL SELECT 'gold', 'agent_sales_ranking_by_city', (SELECT CAST(count(*) AS BIGINT) FROM (SELECT agent_id, agent_city FROM fact GROUP BY agent_id, agent_city))
