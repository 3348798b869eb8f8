-- drop_reasons: reference statement for DuckDB over the raw inputs.
SELECT CAST(count(*) AS BIGINT) AS unmatched_rows,
       CAST(count(*) FILTER (WHERE deal_price IS NULL) AS BIGINT) AS null_price_rows
FROM (SELECT d.* FROM deals d WHERE d.transaction_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM fact f WHERE f.transaction_id = d.transaction_id))
