-- retention: reference statement for DuckDB over the raw inputs.
SELECT bronze_rows, fact_rows, CAST(round(CAST(CAST((CAST(100.0 AS DOUBLE) * (fact_rows) / CAST((bronze_rows) AS DOUBLE)) AS VARCHAR) AS DECIMAL(38,24)), 2) AS DOUBLE) AS retention_pct,
       bronze_rows - fact_rows AS rows_dropped, CAST(round(CAST(CAST((CAST(100.0 AS DOUBLE) * (bronze_rows - fact_rows) / CAST((bronze_rows) AS DOUBLE)) AS VARCHAR) AS DECIMAL(38,24)), 2) AS DOUBLE) AS drop_pct
FROM (SELECT (SELECT CAST(count(*) AS BIGINT) FROM deals) AS bronze_rows,
             (SELECT CAST(count(*) AS BIGINT) FROM fact) AS fact_rows)
