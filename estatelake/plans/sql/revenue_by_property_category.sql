-- revenue_by_property_category: reference statement for DuckDB over the raw inputs.
SELECT property_category, sum(deal_price) AS total_revenue FROM fact GROUP BY property_category
