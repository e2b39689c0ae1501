SELECT account_id, CAST(count(*) AS BIGINT) AS transactions, CAST(sum(amount) AS DECIMAL(38,2)) AS volume
FROM silver_transactions t
WHERE NOT EXISTS (SELECT 1 FROM silver_accounts a WHERE a.account_id = t.account_id)
GROUP BY account_id
