-- agent_listing_workload: reference statement for DuckDB over the raw inputs.
SELECT coalesce(h.agent_id, c.agent_id) AS agent_id,
       CAST(coalesce(h.listings, 0) AS BIGINT) AS listings,
       CAST(coalesce(h.sold_listings, 0) AS BIGINT) AS sold_listings,
       CASE WHEN h.listings IS NULL OR h.listings = 0 THEN NULL
            ELSE CAST(round(CAST(CAST((CAST(h.sold_listings AS DOUBLE) / CAST(h.listings AS DOUBLE)) AS VARCHAR)
                                 AS DECIMAL(38,24)), 4) AS DOUBLE) END AS sold_share,
       CAST(coalesce(c.deals, 0) AS BIGINT) AS deals
FROM (SELECT agent_id, count(*) AS listings, count(*) FILTER (WHERE sold = 1) AS sold_listings
      FROM (SELECT agent_id, listing_id, max(sold_flag) AS sold FROM listings
            WHERE listing_id IS NOT NULL AND property_id IS NOT NULL AND listed_price > 0 AND days_on_market >= 0
            GROUP BY agent_id, listing_id)
      GROUP BY agent_id) h
FULL OUTER JOIN (SELECT agent_id, count(*) AS deals FROM fact GROUP BY agent_id) c
  ON h.agent_id IS NOT DISTINCT FROM c.agent_id
