-- Pairs of properties with buyers interested in both.
, seen AS (
  SELECT DISTINCT customer_id, property_id FROM interactions WHERE customer_id IS NOT NULL AND property_id IS NOT NULL
), buyers AS (SELECT property_id, count(*) AS n FROM seen GROUP BY property_id)
SELECT a.property_id AS property_a, b.property_id AS property_b, count(*) AS shared_buyers,
       count(*) / (any_value(x.n) + any_value(y.n) - count(*)) AS similarity
FROM seen a JOIN seen b ON a.customer_id = b.customer_id AND a.property_id < b.property_id
JOIN buyers x ON x.property_id = a.property_id JOIN buyers y ON y.property_id = b.property_id
GROUP BY a.property_id, b.property_id
