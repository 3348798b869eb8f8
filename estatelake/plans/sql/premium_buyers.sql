-- premium_buyers: reference statement for DuckDB over the raw inputs.
SELECT income_band, CAST(count(*) AS BIGINT) AS premium_purchases, avg(deal_price) AS avg_price
FROM fact WHERE income_band IS NOT NULL AND income_band <> 'unknown' AND property_category = 'high'
GROUP BY income_band
