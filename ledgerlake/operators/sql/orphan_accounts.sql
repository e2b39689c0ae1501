SELECT customer_id, CAST(count(DISTINCT account_id) AS BIGINT) AS accounts, CAST(count(*) AS BIGINT) AS account_rows
FROM silver_accounts a
WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.customer_id = a.customer_id)
GROUP BY customer_id
