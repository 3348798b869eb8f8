-- listing_price_realisation: reference statement for DuckDB over the raw inputs.
SELECT property_type, CAST(count(*) AS BIGINT) AS listed_deals,
       CAST(sum(CAST(r AS DECIMAL(24,4))) AS DOUBLE) / CAST(count(r) AS DOUBLE) AS mean_realisation,
       CAST(count(*) FILTER (WHERE deal_price > listed_price) AS BIGINT) AS above_list
FROM (SELECT property_type, deal_price, listed_price,
             CAST(round(CAST(CAST((deal_price / listed_price) AS VARCHAR) AS DECIMAL(38,24)), 4) AS DOUBLE) AS r
      FROM fact WHERE listed_price IS NOT NULL AND listed_price > 0)
GROUP BY property_type
