-- Cleaned inputs and the silver fact, as common table expressions for DuckDB.
-- Independent statement of the cleaning and join rules, used to test the Spark jobs.
clean_deals AS (
  SELECT transaction_id, customer_id, property_id, agent_id,
         lower(trim(city, ' ')) AS city, deal_date, deal_price, commission_amount,
         lower(trim(coalesce(payment_mode, 'unknown'), ' ')) AS payment_mode,
         CASE WHEN lower(trim(deal_status, ' ')) IN ('completed', 'complete') THEN 'completed'
              WHEN lower(trim(deal_status, ' ')) IN ('cancelled', 'canceled') THEN 'cancelled'
              ELSE 'unknown' END AS deal_status,
         strftime(deal_date, '%Y-%m') AS year_month,
         CAST(year(deal_date) AS INTEGER) AS deal_year,
         CASE WHEN deal_price < 5000000 THEN 'low' WHEN deal_price < 15000000 THEN 'mid'
              WHEN deal_price < 30000000 THEN 'high' ELSE 'luxury' END AS price_category
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY transaction_id
      ORDER BY customer_id NULLS FIRST, property_id NULLS FIRST, agent_id NULLS FIRST, city NULLS FIRST,
               deal_date NULLS FIRST, deal_price NULLS FIRST, commission_amount NULLS FIRST,
               payment_mode NULLS FIRST, deal_status NULLS FIRST) AS rn
    FROM deals
    WHERE transaction_id IS NOT NULL AND deal_date IS NOT NULL AND deal_price > 0
      AND commission_amount > 0 AND commission_amount < deal_price
  ) WHERE rn = 1
),
clean_customers AS (
  SELECT customer_id, age,
         lower(trim(coalesce(home_city, 'unknown'), ' ')) AS home_city,
         lower(trim(coalesce(segment, 'unknown'), ' ')) AS segment,
         CASE WHEN lower(trim(income_band, ' ')) IS NULL
                OR lower(trim(income_band, ' ')) IN ('', 'na', 'n/a', 'unk', 'null') THEN 'unknown'
              WHEN lower(trim(income_band, ' ')) = 'lower' THEN 'low'
              WHEN lower(trim(income_band, ' ')) = 'middle' THEN 'mid'
              WHEN lower(trim(income_band, ' ')) = 'upper' THEN 'high'
              WHEN lower(trim(income_band, ' ')) = 'upper_mid' THEN 'upper-mid'
              WHEN lower(trim(income_band, ' ')) = 'lower_mid' THEN 'lower-mid'
              ELSE lower(trim(income_band, ' ')) END AS income_band,
         lower(trim(coalesce(acquisition_channel, 'unknown'), ' ')) AS acquisition_channel,
         signup_date,
         CAST(year(signup_date) AS INTEGER) AS signup_year
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY customer_id
      ORDER BY age NULLS FIRST, home_city NULLS FIRST, segment NULLS FIRST, income_band NULLS FIRST,
               acquisition_channel NULLS FIRST, signup_date NULLS FIRST) AS rn
    FROM customers
    WHERE customer_id IS NOT NULL AND age > 0
  ) WHERE rn = 1
),
clean_property_units AS (
  SELECT property_id,
         lower(trim(coalesce(property_type, 'unknown'), ' ')) AS property_type,
         lower(trim(coalesce(city, 'unknown'), ' ')) AS city,
         size_sqm, list_price, year_built,
         list_price / size_sqm AS price_per_sqm,
         CAST(year(current_date) - year_built AS INTEGER) AS property_age,
         CASE WHEN list_price < 5000000 THEN 'low' WHEN list_price < 15000000 THEN 'mid'
              WHEN list_price < 30000000 THEN 'high' ELSE 'luxury' END AS property_category
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY property_id
      ORDER BY property_type NULLS FIRST, city NULLS FIRST, size_sqm NULLS FIRST,
               list_price NULLS FIRST, year_built NULLS FIRST) AS rn
    FROM property_units
    WHERE property_id IS NOT NULL AND size_sqm > 0 AND list_price > 0
  ) WHERE rn = 1
),
clean_agents AS (
  SELECT agent_id,
         lower(trim(coalesce(agent_city, 'unknown'), ' ')) AS agent_city,
         experience_years, base_commission_rate, agent_rating,
         CASE WHEN experience_years < 3 THEN 'junior' WHEN experience_years < 8 THEN 'mid'
              ELSE 'senior' END AS experience_level,
         CASE WHEN base_commission_rate < CAST(0.02 AS DOUBLE) THEN 'low'
              WHEN base_commission_rate < CAST(0.05 AS DOUBLE) THEN 'medium'
              ELSE 'high' END AS commission_category
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY agent_id
      ORDER BY agent_city NULLS FIRST, experience_years NULLS FIRST,
               base_commission_rate NULLS FIRST, agent_rating NULLS FIRST) AS rn
    FROM agents
    WHERE agent_id IS NOT NULL AND agent_rating BETWEEN 0 AND 5
  ) WHERE rn = 1
),
clean_listings AS (
  SELECT listing_id, property_id, agent_id,
         lower(trim(coalesce(listing_channel, 'unknown'), ' ')) AS listing_channel,
         listed_price, days_on_market, sold_flag
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY property_id
      ORDER BY listed_price DESC, listing_id ASC, agent_id NULLS FIRST, listing_channel NULLS FIRST,
               days_on_market NULLS FIRST, sold_flag NULLS FIRST) AS rn
    FROM listings
    WHERE listing_id IS NOT NULL AND property_id IS NOT NULL AND listed_price > 0 AND days_on_market >= 0
  ) WHERE rn = 1
),
fact AS (
  SELECT d.property_id, d.agent_id, d.customer_id, d.transaction_id, d.city, d.deal_date,
         d.deal_price, d.commission_amount, d.payment_mode, d.deal_status, d.year_month, d.price_category,
         c.home_city, c.segment, coalesce(c.income_band, 'unknown') AS income_band,
         p.property_type, p.city AS property_city, p.price_per_sqm, p.property_age, p.property_category,
         coalesce(a.agent_city, 'unknown') AS agent_city, a.experience_level, a.commission_category,
         l.listing_channel, l.listed_price, l.days_on_market, l.sold_flag,
         CAST(CASE WHEN d.city = p.city THEN 0 ELSE 1 END AS INTEGER) AS city_variation_flag
  FROM clean_deals d
  LEFT JOIN clean_customers c ON d.customer_id = c.customer_id
  LEFT JOIN clean_property_units p ON d.property_id = p.property_id
  LEFT JOIN clean_agents a ON d.agent_id = a.agent_id
  LEFT JOIN clean_listings l ON d.property_id = l.property_id
)
