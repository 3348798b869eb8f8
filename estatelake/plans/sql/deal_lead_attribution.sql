-- Web events of the buyer in the 90 days before each deal.
, events AS (
  SELECT DISTINCT interaction_id, customer_id, lower(trim(interaction_type, ' ')) AS type, interaction_time FROM interactions
), touches AS (
  SELECT d.transaction_id, e.*,
         row_number() OVER (PARTITION BY d.transaction_id ORDER BY interaction_time, interaction_id) AS nth,
         count(*) OVER (PARTITION BY d.transaction_id) AS touches
  FROM clean_deals d JOIN events e ON e.customer_id = d.customer_id
   AND e.interaction_time < CAST(d.deal_date AS TIMESTAMP)
   AND e.interaction_time >= CAST(d.deal_date AS TIMESTAMP) - INTERVAL 2160 HOURS
)
SELECT d.transaction_id, d.customer_id, d.deal_price, coalesce(l.touches, 0) AS touches,
       f.type AS first_touch_type, l.type AS last_touch_type, l.interaction_time AS last_touch_at
FROM clean_deals d
LEFT JOIN touches f ON f.transaction_id = d.transaction_id AND f.nth = 1
LEFT JOIN touches l ON l.transaction_id = d.transaction_id AND l.nth = l.touches
