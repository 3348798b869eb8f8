-- null_date_check: reference statement for DuckDB over the raw inputs.
SELECT CAST(count(*) FILTER (WHERE deal_date IS NULL) AS BIGINT) AS null_dates FROM fact
