-- revenue_by_city: reference statement for DuckDB over the raw inputs.
SELECT city, sum(deal_price) AS total_revenue FROM fact GROUP BY city
