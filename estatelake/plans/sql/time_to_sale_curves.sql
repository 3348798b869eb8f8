-- Share of listings still unsold per property type and day; unsold listings leave without a sale.
, valid AS (
  SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY property_id NULLS FIRST, agent_id NULLS FIRST,
    listing_channel NULLS FIRST, listed_price, days_on_market, sold_flag NULLS FIRST) AS rn
  FROM listings WHERE listing_id IS NOT NULL AND property_id IS NOT NULL AND listed_price > 0 AND days_on_market >= 0
), per_day AS (
  SELECT property_type, days_on_market AS day, count(*) AS n, count(*) FILTER (sold_flag = 1) AS sold
  FROM (SELECT * FROM valid WHERE rn = 1) l LEFT JOIN clean_property_units p ON p.property_id = l.property_id
  GROUP BY ALL
), risk AS (
  SELECT *, sum(n) OVER (PARTITION BY property_type ORDER BY day DESC) AS at_risk FROM per_day
), curve AS (
  SELECT *, exp(sum(ln(nullif(1 - sold / at_risk, 0))) OVER up_to)
            * min(CASE WHEN sold = at_risk THEN 0 ELSE 1 END) OVER up_to AS unsold_share
  FROM risk WHERE sold > 0 WINDOW up_to AS (PARTITION BY property_type ORDER BY day)
)
SELECT property_type, day, CAST(at_risk AS BIGINT) AS at_risk, sold, coalesce(unsold_share, 0) AS unsold_share,
       min(CASE WHEN coalesce(unsold_share, 0) <= 0.5 + 1e-12 THEN day END) OVER (PARTITION BY property_type) AS median_days
FROM curve
