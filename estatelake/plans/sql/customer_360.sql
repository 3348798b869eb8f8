-- One profile per buyer: purchases, web interactions and monthly activity.
, months AS (
  SELECT customer_id, month, max(visits) AS visits, max(inquiries) AS inquiries, max(saved_listings) AS saved_listings
  FROM (SELECT *, CASE WHEN regexp_full_match(year_month, '[0-9]{4}[-/](0?[1-9]|1[0-2])')
                       THEN year_month[1:4] || '-' || lpad(year_month[6:], 2, '0') ELSE year_month END AS month
        FROM customer_monthly_metrics)
  GROUP BY customer_id, month
)
SELECT c.customer_id, segment, home_city, income_band,
       coalesce(purchases, 0) AS purchases, coalesce(total_spent, 0) AS total_spent, first_deal_date, last_deal_date,
       coalesce(interactions, 0) AS interactions, last_interaction,
       coalesce(visits, 0) AS visits, coalesce(inquiries, 0) AS inquiries, coalesce(saved_listings, 0) AS saved_listings
FROM clean_customers c
LEFT JOIN (SELECT customer_id, count(*) AS purchases, sum(deal_price) AS total_spent, min(deal_date) AS first_deal_date,
                  max(deal_date) AS last_deal_date FROM clean_deals GROUP BY customer_id) d ON d.customer_id = c.customer_id
LEFT JOIN (SELECT customer_id, count(DISTINCT interaction_id) AS interactions, max(interaction_time) AS last_interaction
           FROM interactions GROUP BY customer_id) i ON i.customer_id = c.customer_id
LEFT JOIN (SELECT customer_id, sum(visits) AS visits, sum(inquiries) AS inquiries, sum(saved_listings) AS saved_listings
           FROM months GROUP BY customer_id) m ON m.customer_id = c.customer_id
