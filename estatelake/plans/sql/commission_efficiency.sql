-- commission_efficiency: reference statement for DuckDB over the raw inputs.
SELECT agent_id, avg_commission_ratio FROM (
  SELECT agent_id, CAST(sum(CAST(r AS DECIMAL(20,4))) AS DOUBLE) / CAST(count(r) AS DOUBLE) AS avg_commission_ratio
  FROM (SELECT agent_id, CAST(round(CAST(CAST((commission_amount / deal_price) AS VARCHAR) AS DECIMAL(38,24)), 4) AS DOUBLE) AS r FROM fact) GROUP BY agent_id)
WHERE avg_commission_ratio IS NOT NULL
ORDER BY avg_commission_ratio DESC, agent_id ASC NULLS FIRST LIMIT 10
