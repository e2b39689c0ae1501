, visits AS (
    SELECT account_id, transaction_id, transaction_timestamp,
           nullif(trim(lower(merchant_name), E' \t\n\x0b\f\r'), '') AS merchant
    FROM silver_transactions
), first_frauds AS (
    SELECT account_id, min(transaction_timestamp) AS first_fraud FROM visits
    WHERE transaction_id IN (SELECT transaction_id FROM transaction_reviews WHERE is_fraud)
    GROUP BY account_id HAVING min(transaction_timestamp) IS NOT NULL
), totals AS (
    SELECT (SELECT count(*) FROM first_frauds) / count(DISTINCT account_id) AS share FROM visits
)
SELECT merchant, count(DISTINCT account_id) AS accounts,
       count(DISTINCT CASE WHEN transaction_timestamp < first_fraud THEN account_id END) AS victims,
       CASE WHEN any_value(share) > 0
            THEN count(DISTINCT CASE WHEN transaction_timestamp < first_fraud THEN account_id END)
                 / count(DISTINCT account_id) / any_value(share) END AS lift
FROM visits LEFT JOIN first_frauds USING (account_id) CROSS JOIN totals
WHERE merchant IS NOT NULL GROUP BY merchant
