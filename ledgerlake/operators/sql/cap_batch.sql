SELECT * FROM raw_transactions
WHERE partition_date = (SELECT max(partition_date) FROM raw_transactions)
ORDER BY transaction_id NULLS LAST
LIMIT 500
