-- market_speed_analysis: reference statement for DuckDB over the raw inputs.
SELECT property_type, avg(days_on_market) AS avg_days, CAST(count(*) AS BIGINT) AS transactions
FROM fact GROUP BY property_type
