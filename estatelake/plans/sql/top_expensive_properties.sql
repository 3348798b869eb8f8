-- top_expensive_properties: reference statement for DuckDB over the raw inputs.
SELECT * FROM fact ORDER BY deal_price DESC NULLS LAST, transaction_id ASC NULLS FIRST LIMIT 10
