-- fastest_selling_category: reference statement for DuckDB over the raw inputs.
SELECT property_category, avg(days_on_market) AS avg_days_on_market, CAST(count(*) AS BIGINT) AS total_sales
FROM fact GROUP BY property_category
