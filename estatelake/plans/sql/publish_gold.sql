-- publish_gold: reference statement for DuckDB over the raw inputs.
SELECT 'total_revenue_by_city' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT city FROM fact GROUP BY city)) AS row_count
UNION ALL SELECT 'monthly_property_sales_trend' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT year_month FROM fact GROUP BY year_month)) AS row_count
UNION ALL SELECT 'top_performing_agents' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT agent_id FROM fact GROUP BY agent_id)) AS row_count
UNION ALL SELECT 'most_expensive_properties_sold' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT * FROM fact LIMIT 10)) AS row_count
UNION ALL SELECT 'average_price_by_property_type' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT property_type FROM fact GROUP BY property_type)) AS row_count
UNION ALL SELECT 'customer_purchase_frequency' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT customer_id FROM fact GROUP BY customer_id)) AS row_count
UNION ALL SELECT 'property_demand_by_location' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT city FROM fact GROUP BY city)) AS row_count
UNION ALL SELECT 'repeat_vs_new_customers' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT customer_id FROM fact GROUP BY customer_id)) AS row_count
UNION ALL SELECT 'running_total_revenue' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM fact) AS row_count
UNION ALL SELECT 'agent_sales_ranking_by_city' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT agent_id, agent_city FROM fact GROUP BY agent_id, agent_city)) AS row_count
