-- commission_rule_check: reference statement for DuckDB over the raw inputs.
SELECT commission_amount > deal_price AS invalid_commission, CAST(count(*) AS BIGINT) AS row_count
FROM fact GROUP BY 1
