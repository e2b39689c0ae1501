SELECT account_type, account_status,
       CAST(count(*) AS BIGINT) AS transactions,
       CAST(count_if(is_fraud_flagged) AS BIGINT) AS flagged,
       CAST(sum(amount) AS DECIMAL(38,2)) AS volume,
       CAST(((20000 * count_if(is_fraud_flagged) + count(*)) // (2 * count(*))) * 0.01 AS DECIMAL(5,2)) AS fraud_rate_pct
FROM gold_transactions_flagged
GROUP BY account_type, account_status
