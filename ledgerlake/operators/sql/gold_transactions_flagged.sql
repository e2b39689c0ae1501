SELECT * FROM gold_transactions_flagged
