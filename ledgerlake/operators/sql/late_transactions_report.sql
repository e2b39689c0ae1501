SELECT partition_date,
       CAST(count(*) AS BIGINT) AS transactions,
       CAST(count_if(partition_date - CAST(transaction_timestamp AS DATE) >= 2) AS BIGINT) AS late_transactions,
       CAST(count_if(partition_date - CAST(transaction_timestamp AS DATE) < 0) AS BIGINT) AS future_transactions,
       CAST(max(partition_date - CAST(transaction_timestamp AS DATE)) AS INTEGER) AS max_lag_days,
       CAST(count_if(transaction_timestamp IS NULL) AS BIGINT) AS null_time_transactions
FROM silver_transactions
GROUP BY partition_date
