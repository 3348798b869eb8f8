-- sales_by_income_band: reference statement for DuckDB over the raw inputs.
SELECT coalesce(income_band, 'unknown') AS income_band, CAST(count(*) AS BIGINT) AS total_sales
FROM fact GROUP BY 1
