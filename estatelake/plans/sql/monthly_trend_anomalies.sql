-- Months in which a city's deals or revenue break with the 12 months before.
, months AS (
  SELECT strftime(m, '%Y-%m') AS year_month, row_number() OVER (ORDER BY m) AS nth
  FROM (SELECT unnest(generate_series(date_trunc('month', min(deal_date)), max(deal_date), INTERVAL 1 MONTH)) AS m FROM clean_deals)
), filled AS (
  SELECT c.city, m.year_month, m.nth, count(d.deal_price) AS deals, coalesce(sum(d.deal_price), 0) AS revenue
  FROM (SELECT DISTINCT city FROM clean_deals) c CROSS JOIN months m
  LEFT JOIN clean_deals d ON d.city IS NOT DISTINCT FROM c.city AND d.year_month = m.year_month
  GROUP BY ALL
), expected AS (
  SELECT *, CASE WHEN nth > 12 THEN avg(deals) OVER past END AS expected_deals,
         CASE WHEN nth > 12 THEN avg(revenue) OVER past END AS expected_revenue,
         CASE WHEN nth > 12 THEN 3 * stddev_samp(deals) OVER past END AS deals_limit,
         CASE WHEN nth > 12 THEN 3 * stddev_samp(revenue) OVER past END AS revenue_limit
  FROM filled WINDOW past AS (PARTITION BY city ORDER BY nth ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
)
SELECT city, year_month, deals, revenue, expected_deals, expected_revenue,
       coalesce(abs(deals - expected_deals) > deals_limit + 1e-9, false) AS deals_anomaly,
       coalesce(abs(revenue - expected_revenue) > revenue_limit + 1e-3, false) AS revenue_anomaly
FROM expected
