SELECT partition_date,
       CAST(sum(n) AS BIGINT) AS transactions,
       CAST(sum(CASE WHEN partition_date > first_date THEN n ELSE 0 END) AS BIGINT) AS resent_rows,
       CAST(sum(n - 1) AS BIGINT) AS repeated_in_load_rows
FROM (
    SELECT d.*, min(d.partition_date) OVER (PARTITION BY d.transaction_id) AS first_date
    FROM (SELECT transaction_id, partition_date, count(*) AS n
          FROM silver_transactions GROUP BY transaction_id, partition_date) d
)
GROUP BY partition_date
