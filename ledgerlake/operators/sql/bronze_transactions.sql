SELECT * FROM raw_transactions
