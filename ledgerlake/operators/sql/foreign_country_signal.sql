SELECT transaction_id, account_id, location_country, home_country,
       recomputed_foreign AS is_foreign_transaction, recomputed_foreign AS signal_foreign_transaction,
       partition_date
FROM recomputed_signals
