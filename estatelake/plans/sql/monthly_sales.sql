-- monthly_sales: reference statement for DuckDB over the raw inputs.
SELECT year_month, CAST(count(*) AS BIGINT) AS total_sales FROM fact GROUP BY year_month
