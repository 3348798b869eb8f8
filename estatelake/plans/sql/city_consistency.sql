-- city_consistency: reference statement for DuckDB over the raw inputs.
SELECT city_variation_flag, CAST(count(*) AS BIGINT) AS row_count FROM fact GROUP BY 1
