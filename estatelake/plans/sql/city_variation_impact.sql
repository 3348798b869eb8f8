-- city_variation_impact: reference statement for DuckDB over the raw inputs.
SELECT city_variation_flag, city, CAST(count(*) AS BIGINT) AS total_transactions, avg(deal_price) AS avg_price
FROM fact GROUP BY city_variation_flag, city
