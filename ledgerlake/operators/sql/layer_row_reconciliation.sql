SELECT r.entity, r.partition_date, r.raw_rows,
       coalesce(s.silver_rows, 0) AS silver_rows,
       r.raw_rows - coalesce(s.silver_rows, 0) AS rejected_rows,
       coalesce(s.silver_distinct_ids, 0) AS silver_distinct_ids,
       coalesce(s.silver_rows, 0) - coalesce(s.silver_distinct_ids, 0) AS repeated_id_rows
FROM (
    SELECT 'customers' AS entity, partition_date, CAST(count(*) AS BIGINT) AS raw_rows FROM raw_customers GROUP BY ALL
    UNION ALL SELECT 'accounts', partition_date, CAST(count(*) AS BIGINT) FROM raw_accounts GROUP BY ALL
    UNION ALL SELECT 'transactions', partition_date, CAST(count(*) AS BIGINT) FROM raw_transactions GROUP BY ALL
) r LEFT JOIN (
    SELECT 'customers' AS entity, partition_date, CAST(count(*) AS BIGINT) AS silver_rows,
           CAST(count(DISTINCT customer_id) AS BIGINT) AS silver_distinct_ids FROM silver_customers GROUP BY ALL
    UNION ALL SELECT 'accounts', partition_date, CAST(count(*) AS BIGINT), CAST(count(DISTINCT account_id) AS BIGINT)
    FROM silver_accounts GROUP BY ALL
    UNION ALL SELECT 'transactions', partition_date, CAST(count(*) AS BIGINT), CAST(count(DISTINCT transaction_id) AS BIGINT)
    FROM silver_transactions GROUP BY ALL
) s ON r.entity = s.entity AND r.partition_date = s.partition_date
