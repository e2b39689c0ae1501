SELECT * FROM latest_transactions
