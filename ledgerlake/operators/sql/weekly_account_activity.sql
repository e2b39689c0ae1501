SELECT account_id,
       CAST(date_trunc('week', partition_date) AS DATE) AS week_start,
       CAST(count(*) AS BIGINT) AS transactions,
       CAST(sum(amount) AS DECIMAL(38,2)) AS volume,
       CAST(count_if(is_fraud_flagged) AS BIGINT) AS flagged,
       CAST(coalesce(sum(amount) FILTER (WHERE transaction_status = 'completed'), 0) AS DECIMAL(38,2)) AS completed_volume
FROM gold_transactions_flagged
GROUP BY ALL
