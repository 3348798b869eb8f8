-- The five most similar sold properties of each property's type and city, and the value they suggest.
, sales AS (
  SELECT property_id, deal_price AS sale_price FROM clean_deals WHERE property_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY deal_date DESC, transaction_id DESC) = 1
), ranked AS (
  SELECT s.property_id, s.size_sqm, c.property_id AS comparable_id, sale_price, c.size_sqm AS comparable_size,
         abs(c.size_sqm - s.size_sqm) / s.size_sqm + abs(c.list_price - s.list_price) / s.list_price
           + coalesce(abs(c.year_built - s.year_built) / 20.0::DOUBLE, 1) AS distance,
         row_number() OVER (PARTITION BY s.property_id ORDER BY distance, c.property_id) AS comparable_rank
  FROM clean_property_units s
  JOIN clean_property_units c ON c.property_type = s.property_type AND c.city = s.city AND c.property_id <> s.property_id
  JOIN sales ON sales.property_id = c.property_id
  QUALIFY comparable_rank <= 5
)
SELECT property_id, CAST(comparable_rank AS INTEGER) AS comparable_rank, comparable_id, distance, sale_price,
       avg(sale_price / comparable_size) OVER (PARTITION BY property_id) * size_sqm AS estimated_price
FROM ranked
