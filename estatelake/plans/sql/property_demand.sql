-- property_demand: reference statement for DuckDB over the raw inputs.
SELECT city, CAST(count(*) AS BIGINT) AS total_transactions,
       avg(days_on_market) AS avg_days_on_market, CAST(sum(sold_flag) AS BIGINT) AS sold_properties
FROM fact GROUP BY city
