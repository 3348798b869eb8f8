-- listing_price_realisation_by_city: reference statement for DuckDB over the raw inputs.
SELECT property_type, property_city, CAST(count(*) AS BIGINT) AS deals,
       avg(deal_price / listed_price) AS avg_price_ratio,
       CAST(count(*) FILTER (WHERE deal_price > listed_price) AS BIGINT) AS deals_above_listing
FROM fact WHERE listed_price IS NOT NULL
GROUP BY property_type, property_city
