-- agent_ranking: reference statement for DuckDB over the raw inputs.
SELECT agent_id, agent_city, revenue,
       CAST(rank() OVER (PARTITION BY agent_city ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT agent_id, agent_city, sum(deal_price) AS revenue FROM fact GROUP BY agent_id, agent_city)
