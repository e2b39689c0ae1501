SELECT customer_id, CAST(count(*) AS BIGINT) AS customer_rows, max(partition_date) AS last_partition_date
FROM silver_customers c
WHERE NOT EXISTS (SELECT 1 FROM silver_accounts a WHERE a.customer_id = c.customer_id)
GROUP BY customer_id
