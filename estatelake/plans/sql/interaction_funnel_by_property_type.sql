-- interaction_funnel_by_property_type: reference statement for DuckDB over the raw inputs.
SELECT f.property_type, f.views, f.inquiries, f.visits, f.interacting_buyers,
       CAST(coalesce(c.converted_buyers, 0) AS BIGINT) AS converted_buyers,
       CASE WHEN f.interacting_buyers = 0 THEN NULL
            ELSE CAST(round(CAST(CAST(CAST(coalesce(c.converted_buyers, 0) AS DOUBLE) / CAST(f.interacting_buyers AS DOUBLE)
                                      AS VARCHAR) AS DECIMAL(38,24)), 4) AS DOUBLE) END AS conversion_rate
FROM (
  SELECT p.property_type,
         CAST(count(DISTINCT CASE WHEN lower(trim(i.interaction_type, ' ')) = 'view' THEN i.interaction_id END) AS BIGINT) AS views,
         CAST(count(DISTINCT CASE WHEN lower(trim(i.interaction_type, ' ')) = 'inquiry' THEN i.interaction_id END) AS BIGINT) AS inquiries,
         CAST(count(DISTINCT CASE WHEN lower(trim(i.interaction_type, ' ')) = 'visit' THEN i.interaction_id END) AS BIGINT) AS visits,
         CAST(count(DISTINCT i.customer_id) AS BIGINT) AS interacting_buyers
  FROM interactions i LEFT JOIN clean_property_units p ON i.property_id = p.property_id
  GROUP BY p.property_type
) f
LEFT JOIN (
  SELECT b.property_type, count(*) AS converted_buyers
  FROM (SELECT DISTINCT p.property_type, i.customer_id
        FROM interactions i LEFT JOIN clean_property_units p ON i.property_id = p.property_id
        WHERE i.customer_id IS NOT NULL) b
  WHERE EXISTS (SELECT 1 FROM fact x WHERE x.customer_id = b.customer_id
                AND x.property_type = b.property_type)
  GROUP BY b.property_type
) c ON f.property_type IS NOT DISTINCT FROM c.property_type
