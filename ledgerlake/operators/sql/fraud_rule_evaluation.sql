, judged AS (
    SELECT r.transaction_id, any_value(r.is_fraud) AS is_fraud, max(t.amount) AS amount,
           coalesce(bool_or(t.signal_high_value), false) AS signal_high_value,
           coalesce(bool_or(t.signal_rapid_succession), false) AS signal_rapid_succession,
           coalesce(bool_or(t.signal_foreign_transaction), false) AS signal_foreign_transaction
    FROM transaction_reviews r JOIN silver_transactions t USING (transaction_id) GROUP BY r.transaction_id
)
SELECT signal_high_value, signal_rapid_succession, signal_foreign_transaction,
       CAST(signal_high_value AS INTEGER) + CAST(signal_rapid_succession AS INTEGER)
           + CAST(signal_foreign_transaction AS INTEGER) >= 2 AS is_fraud_flagged,
       count(*) AS reviewed, count(*) FILTER (is_fraud) AS frauds,
       CAST(coalesce(sum(amount) FILTER (is_fraud), 0) AS DECIMAL(38,2)) AS fraud_amount,
       CAST(round(CAST(100 * count(*) FILTER (is_fraud) AS DECIMAL(20,10)) / count(*), 2) AS DECIMAL(5,2)) AS fraud_pct,
       CAST(coalesce(round(CAST(100 * count(*) FILTER (is_fraud) AS DECIMAL(20,10))
            / nullif(sum(count(*) FILTER (is_fraud)) OVER (), 0), 2), 0) AS DECIMAL(5,2)) AS share_of_frauds_pct
FROM judged GROUP BY ALL
