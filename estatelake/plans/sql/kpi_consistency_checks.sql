-- kpi_consistency_checks: reference statement for DuckDB over the raw inputs.
SELECT *,
  (monthly_sales_total = fact_rows AND purchase_frequency_total = fact_rows AND income_band_total = fact_rows
   AND abs(city_revenue_total - fact_revenue) <= 1e-9 * greatest(abs(fact_revenue), 1.0)
   AND abs(category_revenue_total - fact_revenue) <= 1e-9 * greatest(abs(fact_revenue), 1.0)
   AND abs(final_running_revenue - fact_revenue) <= 1e-9 * greatest(abs(fact_revenue), 1.0)) AS consistent
FROM (SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM fact) AS fact_rows,
  (SELECT CAST(sum(n) AS BIGINT) FROM (SELECT count(*) AS n FROM fact GROUP BY year_month)) AS monthly_sales_total,
  (SELECT CAST(sum(n) AS BIGINT) FROM (SELECT count(*) AS n FROM fact GROUP BY customer_id)) AS purchase_frequency_total,
  (SELECT CAST(sum(n) AS BIGINT) FROM (SELECT count(*) AS n FROM fact GROUP BY coalesce(income_band, 'unknown'))) AS income_band_total,
  (SELECT sum(deal_price) FROM fact) AS fact_revenue,
  (SELECT sum(r) FROM (SELECT sum(deal_price) AS r FROM fact GROUP BY city)) AS city_revenue_total,
  (SELECT sum(r) FROM (SELECT sum(deal_price) AS r FROM fact GROUP BY property_category)) AS category_revenue_total,
  (SELECT max(running) FROM (SELECT sum(deal_price) OVER (ORDER BY deal_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running FROM fact)) AS final_running_revenue)
