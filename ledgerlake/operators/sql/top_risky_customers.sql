SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY total_fraud_flags DESC, total_volume DESC, customer_id) AS INTEGER) AS rank,
           customer_id, total_accounts, total_transactions, total_fraud_flags, negative_balance_accounts, total_volume
    FROM (SELECT DISTINCT customer_id, total_accounts, total_transactions, total_fraud_flags,
                 negative_balance_accounts, total_volume
          FROM gold_customer_risk)
) WHERE rank <= 100
