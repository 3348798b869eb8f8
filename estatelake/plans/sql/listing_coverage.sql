-- listing_coverage: reference statement for DuckDB over the raw inputs.
SELECT total_rows, missing_listings, CAST(round(CAST(CAST((CAST(100.0 AS DOUBLE) * (missing_listings) / CAST((total_rows) AS DOUBLE)) AS VARCHAR) AS DECIMAL(38,24)), 2) AS DOUBLE) AS pct_missing_listings
FROM (SELECT CAST(count(*) AS BIGINT) AS total_rows,
             CAST(count(*) FILTER (WHERE listing_channel IS NULL) AS BIGINT) AS missing_listings FROM fact)
