-- agent_scorecard: reference statement for DuckDB over the raw inputs.
SELECT agent_id, agent_city, deals, revenue, total_commission,
       CAST(rank() OVER (ORDER BY total_commission DESC NULLS LAST) AS INTEGER) AS commission_rank,
       CAST(rank() OVER (PARTITION BY agent_city ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS city_rank,
       avg_commission_ratio
FROM (
  SELECT agent_id, agent_city, CAST(count(*) AS BIGINT) AS deals, sum(deal_price) AS revenue,
         sum(commission_amount) AS total_commission,
         CAST(sum(CAST(CAST(round(CAST(CAST((commission_amount / deal_price) AS VARCHAR) AS DECIMAL(38,24)), 4) AS DOUBLE) AS DECIMAL(20,4))) AS DOUBLE) / CAST(count(CAST(round(CAST(CAST((commission_amount / deal_price) AS VARCHAR) AS DECIMAL(38,24)), 4) AS DOUBLE)) AS DOUBLE) AS avg_commission_ratio
  FROM fact GROUP BY agent_id, agent_city)
