SELECT t.transaction_id, t.account_id, t.transaction_type, t.amount, t.currency,
       t.merchant_name, t.merchant_category, t.transaction_status,
       t.transaction_timestamp, t.location_country, t.high AS signal_high_value,
       t.rapid AS signal_rapid_succession, t.foreign_ AS signal_foreign_transaction,
       t.n AS fraud_signal_count,
       t.n >= 2 AS is_fraud_flagged,
       CASE t.n WHEN 0 THEN 'clean' WHEN 1 THEN 'suspicious' ELSE 'high_risk' END AS risk_classification,
       a.account_type, a.account_status, t.partition_date
FROM (
    SELECT *,
           CAST((CASE WHEN high THEN 1 ELSE 0 END) + (CASE WHEN rapid THEN 1 ELSE 0 END)
                + (CASE WHEN foreign_ THEN 1 ELSE 0 END) AS INTEGER) AS n
    FROM (SELECT *, coalesce(amount > 3 * account_average, false) AS high,
                 recomputed_rapid_succession AS rapid, recomputed_foreign AS foreign_
          FROM recomputed_signals)
) t
LEFT JOIN silver_accounts a ON t.account_id = a.account_id
