SELECT transaction_id, account_id, amount, account_average,
       coalesce(amount > 3 * account_average, false) AS signal_high_value,
       signal_high_value AS feed_signal_high_value,
       partition_date
FROM recomputed_signals
