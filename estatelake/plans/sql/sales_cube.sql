-- Sales figures for every subset of four dimensions.
SELECT coalesce(nullif(concat_ws('+',
         CASE WHEN grouping(year_month) = 0 THEN 'year_month' END, CASE WHEN grouping(property_city) = 0 THEN 'property_city' END,
         CASE WHEN grouping(property_type) = 0 THEN 'property_type' END, CASE WHEN grouping(income_band) = 0 THEN 'income_band' END), ''),
         'all') AS grouped_by,
       year_month, property_city, property_type, income_band,
       count(*) AS deals, sum(deal_price) AS revenue, count(DISTINCT customer_id) AS buyers, median(deal_price) AS median_price
FROM fact GROUP BY CUBE (year_month, property_city, property_type, income_band)
