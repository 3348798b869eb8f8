-- listing_conversion_rate: reference statement for DuckDB over the raw inputs.
SELECT listing_channel, total_listings, sold_count,
       CASE WHEN sold_count IS NULL THEN NULL ELSE CAST(round(CAST(CAST((CAST(sold_count AS DOUBLE) / CAST(total_listings AS DOUBLE)) AS VARCHAR) AS DECIMAL(38,24)), 4) AS DOUBLE) END AS conversion_rate
FROM (SELECT listing_channel, CAST(count(*) AS BIGINT) AS total_listings, CAST(sum(sold_flag) AS BIGINT) AS sold_count
      FROM fact GROUP BY listing_channel)
