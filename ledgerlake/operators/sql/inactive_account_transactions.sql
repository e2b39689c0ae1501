, snapshots AS (
    SELECT account_id, partition_date, min(account_status) AS account_status
    FROM silver_accounts GROUP BY account_id, partition_date
)
SELECT t.transaction_id, t.account_id, t.transaction_type, t.amount, t.currency, t.transaction_status,
       t.transaction_timestamp, t.partition_date, s.account_status AS status_then, s.partition_date AS snapshot_date
FROM silver_transactions t
ASOF JOIN snapshots s ON t.account_id = s.account_id AND t.partition_date >= s.partition_date
WHERE s.account_status IN ('closed', 'dormant')
