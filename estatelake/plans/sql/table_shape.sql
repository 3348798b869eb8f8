-- table_shape: reference statement for DuckDB over the raw inputs.
SELECT CAST(s.position AS INTEGER) AS position, s.column_name, s.data_type,
       (SELECT CAST(count(*) AS BIGINT) FROM fact) AS row_count, CAST(28 AS INTEGER) AS column_count
FROM (VALUES
  (1, 'property_id', 'string'),
  (2, 'agent_id', 'string'),
  (3, 'customer_id', 'string'),
  (4, 'transaction_id', 'string'),
  (5, 'city', 'string'),
  (6, 'deal_date', 'date'),
  (7, 'deal_price', 'double'),
  (8, 'commission_amount', 'double'),
  (9, 'payment_mode', 'string'),
  (10, 'deal_status', 'string'),
  (11, 'year_month', 'string'),
  (12, 'price_category', 'string'),
  (13, 'home_city', 'string'),
  (14, 'segment', 'string'),
  (15, 'income_band', 'string'),
  (16, 'property_type', 'string'),
  (17, 'property_city', 'string'),
  (18, 'price_per_sqm', 'double'),
  (19, 'property_age', 'int'),
  (20, 'property_category', 'string'),
  (21, 'agent_city', 'string'),
  (22, 'experience_level', 'string'),
  (23, 'commission_category', 'string'),
  (24, 'listing_channel', 'string'),
  (25, 'listed_price', 'double'),
  (26, 'days_on_market', 'int'),
  (27, 'sold_flag', 'int'),
  (28, 'city_variation_flag', 'int')) AS s(position, column_name, data_type)
