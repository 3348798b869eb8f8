-- reference_integrity: reference statement for DuckDB over the raw inputs.
SELECT 'deals' AS child_table, 'customer_id' AS column_name, 'customers' AS parent_table, count(*) AS total_rows,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_ids,
       count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS unknown_ids,
       count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
                          AND customer_id NOT IN (SELECT customer_id FROM clean_customers)) AS rejected_ids,
       count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM clean_customers)) AS matched_rows
FROM deals
UNION ALL
SELECT 'interactions' AS child_table, 'customer_id' AS column_name, 'customers' AS parent_table, count(*) AS total_rows,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_ids,
       count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS unknown_ids,
       count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
                          AND customer_id NOT IN (SELECT customer_id FROM clean_customers)) AS rejected_ids,
       count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM clean_customers)) AS matched_rows
FROM interactions
UNION ALL
SELECT 'customer_monthly_metrics' AS child_table, 'customer_id' AS column_name, 'customers' AS parent_table, count(*) AS total_rows,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_ids,
       count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS unknown_ids,
       count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
                          AND customer_id NOT IN (SELECT customer_id FROM clean_customers)) AS rejected_ids,
       count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM clean_customers)) AS matched_rows
FROM customer_monthly_metrics
UNION ALL
SELECT 'deals' AS child_table, 'property_id' AS column_name, 'property_units' AS parent_table, count(*) AS total_rows,
       count(*) FILTER (WHERE property_id IS NULL) AS null_ids,
       count(*) FILTER (WHERE property_id IS NOT NULL AND property_id NOT IN (SELECT property_id FROM property_units WHERE property_id IS NOT NULL)) AS unknown_ids,
       count(*) FILTER (WHERE property_id IN (SELECT property_id FROM property_units WHERE property_id IS NOT NULL)
                          AND property_id NOT IN (SELECT property_id FROM clean_property_units)) AS rejected_ids,
       count(*) FILTER (WHERE property_id IN (SELECT property_id FROM clean_property_units)) AS matched_rows
FROM deals
UNION ALL
SELECT 'listings' AS child_table, 'property_id' AS column_name, 'property_units' AS parent_table, count(*) AS total_rows,
       count(*) FILTER (WHERE property_id IS NULL) AS null_ids,
       count(*) FILTER (WHERE property_id IS NOT NULL AND property_id NOT IN (SELECT property_id FROM property_units WHERE property_id IS NOT NULL)) AS unknown_ids,
       count(*) FILTER (WHERE property_id IN (SELECT property_id FROM property_units WHERE property_id IS NOT NULL)
                          AND property_id NOT IN (SELECT property_id FROM clean_property_units)) AS rejected_ids,
       count(*) FILTER (WHERE property_id IN (SELECT property_id FROM clean_property_units)) AS matched_rows
FROM listings
UNION ALL
SELECT 'interactions' AS child_table, 'property_id' AS column_name, 'property_units' AS parent_table, count(*) AS total_rows,
       count(*) FILTER (WHERE property_id IS NULL) AS null_ids,
       count(*) FILTER (WHERE property_id IS NOT NULL AND property_id NOT IN (SELECT property_id FROM property_units WHERE property_id IS NOT NULL)) AS unknown_ids,
       count(*) FILTER (WHERE property_id IN (SELECT property_id FROM property_units WHERE property_id IS NOT NULL)
                          AND property_id NOT IN (SELECT property_id FROM clean_property_units)) AS rejected_ids,
       count(*) FILTER (WHERE property_id IN (SELECT property_id FROM clean_property_units)) AS matched_rows
FROM interactions
UNION ALL
SELECT 'deals' AS child_table, 'agent_id' AS column_name, 'agents' AS parent_table, count(*) AS total_rows,
       count(*) FILTER (WHERE agent_id IS NULL) AS null_ids,
       count(*) FILTER (WHERE agent_id IS NOT NULL AND agent_id NOT IN (SELECT agent_id FROM agents WHERE agent_id IS NOT NULL)) AS unknown_ids,
       count(*) FILTER (WHERE agent_id IN (SELECT agent_id FROM agents WHERE agent_id IS NOT NULL)
                          AND agent_id NOT IN (SELECT agent_id FROM clean_agents)) AS rejected_ids,
       count(*) FILTER (WHERE agent_id IN (SELECT agent_id FROM clean_agents)) AS matched_rows
FROM deals
UNION ALL
SELECT 'listings' AS child_table, 'agent_id' AS column_name, 'agents' AS parent_table, count(*) AS total_rows,
       count(*) FILTER (WHERE agent_id IS NULL) AS null_ids,
       count(*) FILTER (WHERE agent_id IS NOT NULL AND agent_id NOT IN (SELECT agent_id FROM agents WHERE agent_id IS NOT NULL)) AS unknown_ids,
       count(*) FILTER (WHERE agent_id IN (SELECT agent_id FROM agents WHERE agent_id IS NOT NULL)
                          AND agent_id NOT IN (SELECT agent_id FROM clean_agents)) AS rejected_ids,
       count(*) FILTER (WHERE agent_id IN (SELECT agent_id FROM clean_agents)) AS matched_rows
FROM listings
