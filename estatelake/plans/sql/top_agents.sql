-- top_agents: reference statement for DuckDB over the raw inputs.
SELECT agent_id, total_commission,
       CAST(rank() OVER (ORDER BY total_commission DESC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT agent_id, sum(commission_amount) AS total_commission FROM fact GROUP BY agent_id)
