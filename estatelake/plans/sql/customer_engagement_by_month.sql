-- customer_engagement_by_month: reference statement for DuckDB over the raw inputs.
SELECT m.year_month, coalesce(c.segment, 'unknown') AS segment, CAST(count(m.customer_id) AS BIGINT) AS buyers,
       CAST(sum(m.visits) AS BIGINT) AS visits, CAST(sum(m.inquiries) AS BIGINT) AS inquiries,
       CAST(sum(m.saved_listings) AS BIGINT) AS saved_listings,
       CASE WHEN sum(m.visits) IS NULL OR sum(m.visits) = 0 OR sum(m.inquiries) IS NULL THEN NULL
            ELSE CAST(round(CAST(CAST(CAST(sum(m.inquiries) AS DOUBLE) / CAST(sum(m.visits) AS DOUBLE) AS VARCHAR)
                                 AS DECIMAL(38,24)), 4) AS DOUBLE) END AS inquiries_per_visit
FROM (
  SELECT customer_id, ym AS year_month, max(visits) AS visits, max(inquiries) AS inquiries,
         max(saved_listings) AS saved_listings
  FROM (
    SELECT customer_id, visits, inquiries, saved_listings,
           CASE WHEN customer_id IS NULL THEN row_number() OVER () END AS nobody,
           CASE WHEN regexp_extract(trim(year_month), '^(\d{4})[-/](\d{1,2})$', 1) <> ''
                 AND TRY_CAST(regexp_extract(trim(year_month), '^(\d{4})[-/](\d{1,2})$', 2) AS INTEGER) BETWEEN 1 AND 12
                THEN regexp_extract(trim(year_month), '^(\d{4})[-/](\d{1,2})$', 1) || '-' ||
                     lpad(regexp_extract(trim(year_month), '^(\d{4})[-/](\d{1,2})$', 2), 2, '0') END AS ym
    FROM customer_monthly_metrics
  ) WHERE ym IS NOT NULL
  GROUP BY customer_id, ym, nobody
) m
LEFT JOIN clean_customers c ON m.customer_id = c.customer_id
GROUP BY m.year_month, coalesce(c.segment, 'unknown')
