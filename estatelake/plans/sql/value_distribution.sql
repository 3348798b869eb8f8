-- value_distribution: reference statement for DuckDB over the raw inputs.
SELECT income_band, CAST(count(*) AS BIGINT) AS row_count FROM fact GROUP BY income_band
