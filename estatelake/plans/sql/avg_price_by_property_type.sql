-- avg_price_by_property_type: reference statement for DuckDB over the raw inputs.
SELECT property_type, avg(deal_price) AS avg_price FROM fact GROUP BY property_type
