SELECT account_id AS value, CAST(count(*) AS BIGINT) AS n
FROM silver_accounts
WHERE account_id IS NOT NULL
GROUP BY account_id
HAVING count(*) > 1
