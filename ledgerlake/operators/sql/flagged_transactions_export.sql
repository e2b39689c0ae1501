SELECT * FROM gold_transactions_flagged WHERE is_fraud_flagged
