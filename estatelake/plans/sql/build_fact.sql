-- build_fact: reference statement for DuckDB over the raw inputs.
SELECT * FROM fact
