-- monthly_revenue_by_city: reference statement for DuckDB over the raw inputs.
SELECT year_month, city, CAST(count(*) AS BIGINT) AS deals, sum(deal_price) AS revenue
FROM fact GROUP BY year_month, city
