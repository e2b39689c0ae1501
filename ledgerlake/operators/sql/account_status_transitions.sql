SELECT * FROM (
    SELECT account_id, partition_date,
           lag(partition_date) OVER w AS previous_date,
           lag(account_status) OVER w AS previous_status,
           account_status,
           lag(balance < 0) OVER w AS previous_negative,
           balance < 0 AS negative,
           lag(balance) OVER w AS previous_balance,
           balance
    FROM (
        SELECT * FROM (
            SELECT *, row_number() OVER (
                PARTITION BY account_id, partition_date
                ORDER BY ingested_at DESC NULLS LAST, customer_id ASC NULLS FIRST, account_type ASC NULLS FIRST,
                         account_status ASC NULLS FIRST, balance ASC NULLS FIRST, currency ASC NULLS FIRST,
                         credit_limit ASC NULLS FIRST, opened_date ASC NULLS FIRST,
                         last_activity_date ASC NULLS FIRST, is_negative_balance ASC NULLS FIRST) AS rn
            FROM silver_accounts
        ) WHERE rn = 1
    )
    WINDOW w AS (PARTITION BY account_id ORDER BY partition_date)
)
WHERE previous_date IS NOT NULL
  AND (previous_status IS DISTINCT FROM account_status OR previous_negative IS DISTINCT FROM negative)
