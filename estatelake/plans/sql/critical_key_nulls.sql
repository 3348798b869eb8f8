-- critical_key_nulls: reference statement for DuckDB over the raw inputs.
SELECT CAST(count(*) FILTER (WHERE transaction_id IS NULL OR customer_id IS NULL OR property_id IS NULL OR agent_id IS NULL) AS BIGINT) AS critical_nulls FROM fact
