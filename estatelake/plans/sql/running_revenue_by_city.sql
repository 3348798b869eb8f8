-- running_revenue_by_city: reference statement for DuckDB over the raw inputs.
SELECT city, deal_date, daily_revenue,
       sum(daily_revenue) OVER (PARTITION BY city ORDER BY deal_date ASC NULLS FIRST
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_revenue
FROM (SELECT city, deal_date, sum(deal_price) AS daily_revenue FROM fact GROUP BY city, deal_date)
