, flagged AS (
    SELECT DISTINCT account_id, transaction_id, transaction_timestamp, amount
    FROM scored_transactions WHERE fraud_signal_count >= 2
), starts AS (
    SELECT *, CASE WHEN transaction_timestamp - lag(transaction_timestamp) OVER w <= INTERVAL 168 HOURS
                   THEN 0 ELSE 1 END AS starts
    FROM flagged WHERE transaction_timestamp IS NOT NULL
    WINDOW w AS (PARTITION BY account_id ORDER BY transaction_timestamp)
), numbered AS (
    SELECT account_id, transaction_timestamp, amount,
           sum(starts) OVER (PARTITION BY account_id ORDER BY transaction_timestamp) AS n
    FROM starts
), cases AS (
    SELECT account_id, n, transaction_timestamp, amount FROM numbered
    UNION ALL
    SELECT f.account_id, 1 + coalesce((SELECT max(n) FROM numbered b WHERE b.account_id = f.account_id), 0), NULL, f.amount
    FROM flagged f WHERE f.transaction_timestamp IS NULL
), owners AS (
    SELECT account_id, min(customer_id) AS customer_id FROM silver_accounts a
    WHERE partition_date = (SELECT max(partition_date) FROM silver_accounts b WHERE b.account_id = a.account_id)
    GROUP BY account_id
), contacts AS (
    SELECT customer_id, full_name, email FROM silver_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY partition_date DESC, full_name, email) = 1
)
SELECT c.account_id, CAST(n AS INTEGER) AS case_number, min(transaction_timestamp) AS first_at,
       max(transaction_timestamp) AS last_at, count(*) AS transactions, CAST(sum(amount) AS DECIMAL(38,2)) AS amount,
       any_value(o.customer_id) AS customer_id, any_value(k.full_name) AS full_name, any_value(k.email) AS email
FROM cases c LEFT JOIN owners o USING (account_id) LEFT JOIN contacts k ON k.customer_id = o.customer_id
GROUP BY c.account_id, n
