SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY fraud_flagged_count DESC, total_volume DESC, account_id) AS INTEGER) AS rank,
           account_id, total_transactions, fraud_flagged_count, total_volume, fraud_rate_pct
    FROM (SELECT DISTINCT account_id, total_transactions, fraud_flagged_count, total_volume, fraud_rate_pct
          FROM gold_account_summary)
) WHERE rank <= 100
