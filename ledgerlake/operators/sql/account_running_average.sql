SELECT transaction_id, account_id, transaction_timestamp, amount, partition_date, account_average
FROM recomputed_signals
