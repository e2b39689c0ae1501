SELECT transaction_id, account_id, transaction_timestamp, partition_date, seconds_since_previous,
       recomputed_rapid_succession AS signal_rapid_succession
FROM recomputed_signals
