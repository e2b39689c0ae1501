SELECT * FROM raw_transactions WHERE amount IS NULL
