SELECT entity, partition_date, reason, CAST(count(*) AS BIGINT) AS rejected_rows FROM (
    SELECT 'customers' AS entity, partition_date,
           CASE WHEN customer_id IS NULL THEN 'null_customer_id'
                WHEN full_name IS NULL THEN 'null_full_name'
                WHEN email IS NULL THEN 'null_email'
                WHEN NOT contains(email, '@') THEN 'email_without_at' END AS reason
    FROM raw_customers
    UNION ALL
    SELECT 'accounts', partition_date,
           CASE WHEN account_id IS NULL THEN 'null_account_id'
                WHEN customer_id IS NULL THEN 'null_customer_id'
                WHEN balance IS NULL THEN 'null_balance' END
    FROM raw_accounts
    UNION ALL
    SELECT 'transactions', partition_date,
           CASE WHEN transaction_id IS NULL THEN 'null_transaction_id'
                WHEN account_id IS NULL THEN 'null_account_id'
                WHEN amount IS NULL THEN 'null_amount'
                WHEN amount <= 0 THEN 'non_positive_amount' END
    FROM raw_transactions
) WHERE reason IS NOT NULL
GROUP BY ALL
