SELECT CAST(transaction_timestamp AS DATE) AS event_date,
       CAST(count(*) AS BIGINT) AS transactions,
       CAST(count_if(fraud_signal_count >= 2) AS BIGINT) AS flagged,
       CAST(sum(amount) AS DECIMAL(38,2)) AS volume
FROM scored_transactions
WHERE transaction_timestamp IS NOT NULL
GROUP BY CAST(transaction_timestamp AS DATE)
