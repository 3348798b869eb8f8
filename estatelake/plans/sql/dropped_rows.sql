-- dropped_rows: reference statement for DuckDB over the raw inputs.
SELECT d.* FROM deals d
WHERE d.transaction_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM fact f WHERE f.transaction_id = d.transaction_id)
