-- future_date_check: reference statement for DuckDB over the raw inputs.
SELECT deal_date > current_date AS future_date, CAST(count(*) AS BIGINT) AS row_count
FROM fact GROUP BY 1
