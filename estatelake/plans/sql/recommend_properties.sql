-- Unsold properties that buyers with the same interests looked at, the ten best per buyer.
, seen AS (
  SELECT DISTINCT customer_id, property_id FROM interactions WHERE customer_id IS NOT NULL AND property_id IS NOT NULL
), scores AS (
  SELECT me.customer_id, theirs.property_id, count(DISTINCT (other.customer_id, me.property_id)) AS score
  FROM seen me
  JOIN seen other ON other.property_id = me.property_id AND other.customer_id <> me.customer_id
  JOIN seen theirs ON theirs.customer_id = other.customer_id
  JOIN clean_listings l ON l.property_id = theirs.property_id AND coalesce(l.sold_flag, 0) <> 1
  WHERE NOT EXISTS (FROM seen k WHERE k.customer_id = me.customer_id AND k.property_id = theirs.property_id)
    AND NOT EXISTS (FROM clean_deals d WHERE d.customer_id = me.customer_id AND d.property_id = theirs.property_id)
  GROUP BY me.customer_id, theirs.property_id
)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, property_id) AS INTEGER) AS recommendation_rank,
       property_id, score
FROM scores QUALIFY recommendation_rank <= 10
