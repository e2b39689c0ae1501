SELECT account_id, partition_date, balance, is_negative_balance, balance < 0 AS recomputed
FROM silver_accounts
WHERE is_negative_balance IS NULL OR is_negative_balance <> (balance < 0)
