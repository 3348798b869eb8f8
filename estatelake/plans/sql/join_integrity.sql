-- join_integrity: reference statement for DuckDB over the raw inputs.
SELECT total_rows, missing_customers, missing_properties, missing_agents,
  CAST(round(CAST(CAST((CAST(100.0 AS DOUBLE) * (missing_customers) / CAST((total_rows) AS DOUBLE)) AS VARCHAR) AS DECIMAL(38,24)), 2) AS DOUBLE) AS pct_missing_customers,
  CAST(round(CAST(CAST((CAST(100.0 AS DOUBLE) * (missing_properties) / CAST((total_rows) AS DOUBLE)) AS VARCHAR) AS DECIMAL(38,24)), 2) AS DOUBLE) AS pct_missing_properties,
  CAST(round(CAST(CAST((CAST(100.0 AS DOUBLE) * (missing_agents) / CAST((total_rows) AS DOUBLE)) AS VARCHAR) AS DECIMAL(38,24)), 2) AS DOUBLE) AS pct_missing_agents,
  CAST(round(CAST(CAST((CAST(100.0 AS DOUBLE) - CAST(100.0 AS DOUBLE) * (missing_customers + missing_properties + missing_agents) / (CAST(3.0 AS DOUBLE) * CAST(total_rows AS DOUBLE))) AS VARCHAR) AS DECIMAL(38,24)), 2) AS DOUBLE) AS join_success,
  CAST(round(CAST(CAST((CAST(100.0 AS DOUBLE) - CAST(100.0 AS DOUBLE) * (missing_customers + missing_properties) / (CAST(3.0 AS DOUBLE) * CAST(total_rows AS DOUBLE))) AS VARCHAR) AS DECIMAL(38,24)), 2) AS DOUBLE) AS join_success_legacy
FROM (SELECT CAST(count(*) AS BIGINT) AS total_rows,
             CAST(count(*) FILTER (WHERE home_city IS NULL) AS BIGINT) AS missing_customers,
             CAST(count(*) FILTER (WHERE property_type IS NULL) AS BIGINT) AS missing_properties,
             CAST(count(*) FILTER (WHERE experience_level IS NULL) AS BIGINT) AS missing_agents
      FROM fact)
