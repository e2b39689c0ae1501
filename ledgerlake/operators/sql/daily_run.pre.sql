-- The raw tables after loading the latest landed run date: that date's slice is replaced by the
-- records of all its landed objects (every object of the date is valid in the given tables).
run_date AS (SELECT max(ds) AS ds FROM main.landed_feeds),
landed_records AS (
    SELECT f.entity, f.ds, unnest(json_extract(f.body, '$.data[*]')) AS r
    FROM main.landed_feeds f JOIN run_date d ON f.ds = d.ds
),
raw_customers AS (
    SELECT * FROM main.raw_customers WHERE partition_date <> (SELECT ds FROM run_date)
    UNION ALL BY NAME
    SELECT json_extract_string(r, '$.customer_id') AS customer_id,
           json_extract_string(r, '$.full_name') AS full_name,
           json_extract_string(r, '$.email') AS email,
           json_extract_string(r, '$.phone') AS phone,
           json_extract_string(r, '$.date_of_birth') AS date_of_birth,
           json_extract_string(r, '$.address') AS address,
           json_extract_string(r, '$.risk_level') AS risk_level,
           json_extract_string(r, '$.customer_segment') AS customer_segment,
           json_extract_string(r, '$.created_at') AS created_at,
           CAST(json_extract_string(r, '$.is_active') AS BOOLEAN) AS is_active,
           TIMESTAMP '2000-01-01 00:00:00' AS ingested_at, ds AS partition_date
    FROM landed_records WHERE entity = 'customers'
),
raw_accounts AS (
    SELECT * FROM main.raw_accounts WHERE partition_date <> (SELECT ds FROM run_date)
    UNION ALL BY NAME
    SELECT json_extract_string(r, '$.account_id') AS account_id,
           json_extract_string(r, '$.customer_id') AS customer_id,
           json_extract_string(r, '$.account_type') AS account_type,
           json_extract_string(r, '$.account_status') AS account_status,
           CAST(json_extract_string(r, '$.balance') AS DECIMAL(38,18)) AS balance,
           json_extract_string(r, '$.currency') AS currency,
           CAST(json_extract_string(r, '$.credit_limit') AS DECIMAL(38,18)) AS credit_limit,
           json_extract_string(r, '$.opened_date') AS opened_date,
           json_extract_string(r, '$.last_activity_date') AS last_activity_date,
           CAST(json_extract_string(r, '$.is_negative_balance') AS BOOLEAN) AS is_negative_balance,
           TIMESTAMP '2000-01-01 00:00:00' AS ingested_at, ds AS partition_date
    FROM landed_records WHERE entity = 'accounts'
),
raw_transactions AS (
    SELECT * FROM main.raw_transactions WHERE partition_date <> (SELECT ds FROM run_date)
    UNION ALL BY NAME
    SELECT json_extract_string(r, '$.transaction_id') AS transaction_id,
           json_extract_string(r, '$.account_id') AS account_id,
           json_extract_string(r, '$.transaction_type') AS transaction_type,
           CAST(json_extract_string(r, '$.amount') AS DECIMAL(38,18)) AS amount,
           json_extract_string(r, '$.currency') AS currency,
           json_extract_string(r, '$.merchant_name') AS merchant_name,
           json_extract_string(r, '$.merchant_category') AS merchant_category,
           json_extract_string(r, '$.transaction_status') AS transaction_status,
           json_extract_string(r, '$.timestamp') AS timestamp,
           json_extract_string(r, '$.location_country') AS location_country,
           CAST(json_extract_string(r, '$.is_foreign_transaction') AS BOOLEAN) AS is_foreign_transaction,
           CAST(json_extract_string(r, '$.signal_high_value') AS BOOLEAN) AS signal_high_value,
           CAST(json_extract_string(r, '$.signal_rapid_succession') AS BOOLEAN) AS signal_rapid_succession,
           CAST(json_extract_string(r, '$.signal_foreign_transaction') AS BOOLEAN) AS signal_foreign_transaction,
           CAST(json_extract_string(r, '$.avg_account_amount') AS DECIMAL(38,18)) AS avg_account_amount,
           TIMESTAMP '2000-01-01 00:00:00' AS ingested_at, ds AS partition_date
    FROM landed_records WHERE entity = 'transactions'
)
