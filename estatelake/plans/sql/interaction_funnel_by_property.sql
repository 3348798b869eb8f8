-- interaction_funnel_by_property: reference statement for DuckDB over the raw inputs.
SELECT *, CASE WHEN conversion_rate IS NOT NULL
               THEN CAST(rank() OVER (ORDER BY conversion_rate DESC NULLS LAST) AS INTEGER) END AS conversion_rank
FROM (
  SELECT p.property_id, coalesce(views, 0) AS views, coalesce(inquiries, 0) AS inquiries, coalesce(visits, 0) AS visits,
         coalesce(interested, 0) AS interested_buyers, coalesce(converted, 0) AS converted_buyers, coalesce(d.deals, 0) AS deals,
         CASE WHEN interested > 0 THEN CAST(converted AS DOUBLE) / interested END AS conversion_rate,
         CAST(rank() OVER (ORDER BY coalesce(interested, 0) DESC) AS INTEGER) AS interest_rank
  FROM (SELECT property_id FROM interactions UNION SELECT property_id FROM clean_deals) p
  LEFT JOIN (
    SELECT i.property_id,
           count(DISTINCT interaction_id) FILTER (WHERE lower(trim(interaction_type, ' ')) = 'view') AS views,
           count(DISTINCT interaction_id) FILTER (WHERE lower(trim(interaction_type, ' ')) = 'inquiry') AS inquiries,
           count(DISTINCT interaction_id) FILTER (WHERE lower(trim(interaction_type, ' ')) = 'visit') AS visits,
           count(DISTINCT i.customer_id) AS interested, count(DISTINCT b.customer_id) AS converted
    FROM interactions i
    LEFT JOIN (SELECT DISTINCT property_id, customer_id FROM clean_deals) b
      ON b.property_id = i.property_id AND b.customer_id = i.customer_id
    GROUP BY i.property_id
  ) f ON f.property_id = p.property_id
  LEFT JOIN (SELECT property_id, count(*) AS deals FROM clean_deals GROUP BY property_id) d ON d.property_id = p.property_id
  WHERE p.property_id IS NOT NULL
)
