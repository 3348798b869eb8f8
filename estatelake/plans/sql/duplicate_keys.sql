-- duplicate_keys: reference statement for DuckDB over the raw inputs.
SELECT transaction_id, CAST(count(*) AS BIGINT) AS occurrences
FROM deals GROUP BY transaction_id HAVING count(*) > 1
