-- high_value_buyers: reference statement for DuckDB over the raw inputs.
SELECT income_band, avg(deal_price) AS avg_purchase_value, CAST(count(*) AS BIGINT) AS total_transactions
FROM fact WHERE income_band IS NOT NULL AND income_band <> 'unknown' GROUP BY income_band
