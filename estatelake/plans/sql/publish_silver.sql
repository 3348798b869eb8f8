-- publish_silver: reference statement for DuckDB over the raw inputs.
SELECT 'silver_customers' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM clean_customers) AS row_count
UNION ALL SELECT 'silver_properties' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM clean_property_units) AS row_count
UNION ALL SELECT 'silver_agents' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM clean_agents) AS row_count
UNION ALL SELECT 'silver_listings' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM clean_listings) AS row_count
UNION ALL SELECT 'silver_real_estate_fact' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM fact) AS row_count
