-- Failures of each declared rule; the rule list itself comes from dq_rules.
SELECT CAST(r.rule_id AS INTEGER) AS rule_id, r.layer, r.table_name, r.column_name, r.rule,
       CAST(coalesce(f.failures, 0) AS BIGINT) AS failures, coalesce(f.failures, 0) = 0 AS passed
FROM dq_rules r LEFT JOIN (
    SELECT 1 AS rule_id, count(*) AS failures FROM raw_customers WHERE customer_id IS NULL
    UNION ALL
    SELECT 2, count(DISTINCT risk_level) FROM raw_customers, (SELECT accepted_values AS ok FROM dq_rules WHERE rule_id = 2) WHERE risk_level IS NOT NULL AND NOT list_contains(ok, risk_level)
    UNION ALL
    SELECT 3 AS rule_id, count(*) AS failures FROM raw_accounts WHERE account_id IS NULL
    UNION ALL
    SELECT 4, count(DISTINCT account_type) FROM raw_accounts, (SELECT accepted_values AS ok FROM dq_rules WHERE rule_id = 4) WHERE account_type IS NOT NULL AND NOT list_contains(ok, account_type)
    UNION ALL
    SELECT 5 AS rule_id, count(*) AS failures FROM raw_transactions WHERE transaction_id IS NULL
    UNION ALL
    SELECT 6 AS rule_id, count(*) AS failures FROM raw_transactions WHERE amount IS NULL
    UNION ALL
    SELECT 7, count(*) FROM (SELECT customer_id FROM silver_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)
    UNION ALL
    SELECT 8 AS rule_id, count(*) AS failures FROM silver_customers WHERE customer_id IS NULL
    UNION ALL
    SELECT 9 AS rule_id, count(*) AS failures FROM silver_customers WHERE email IS NULL
    UNION ALL
    SELECT 10, count(DISTINCT risk_level) FROM silver_customers, (SELECT accepted_values AS ok FROM dq_rules WHERE rule_id = 10) WHERE risk_level IS NOT NULL AND NOT list_contains(ok, risk_level)
    UNION ALL
    SELECT 11, count(*) FROM (SELECT account_id FROM silver_accounts WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) > 1)
    UNION ALL
    SELECT 12 AS rule_id, count(*) AS failures FROM silver_accounts WHERE account_id IS NULL
    UNION ALL
    SELECT 13, count(DISTINCT account_type) FROM silver_accounts, (SELECT accepted_values AS ok FROM dq_rules WHERE rule_id = 13) WHERE account_type IS NOT NULL AND NOT list_contains(ok, account_type)
    UNION ALL
    SELECT 14, count(*) FROM (SELECT transaction_id FROM silver_transactions WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1)
    UNION ALL
    SELECT 15 AS rule_id, count(*) AS failures FROM silver_transactions WHERE transaction_id IS NULL
    UNION ALL
    SELECT 16 AS rule_id, count(*) AS failures FROM silver_transactions WHERE amount IS NULL
    UNION ALL
    SELECT 17, count(*) FROM (SELECT transaction_id FROM gold_transactions_flagged WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1)
    UNION ALL
    SELECT 18 AS rule_id, count(*) AS failures FROM gold_transactions_flagged WHERE transaction_id IS NULL
    UNION ALL
    SELECT 19 AS rule_id, count(*) AS failures FROM gold_transactions_flagged WHERE fraud_signal_count IS NULL
    UNION ALL
    SELECT 20, count(DISTINCT risk_classification) FROM gold_transactions_flagged, (SELECT accepted_values AS ok FROM dq_rules WHERE rule_id = 20) WHERE risk_classification IS NOT NULL AND NOT list_contains(ok, risk_classification)
    UNION ALL
    SELECT 21, count(*) FROM (SELECT account_id FROM gold_account_summary WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) > 1)
    UNION ALL
    SELECT 22 AS rule_id, count(*) AS failures FROM gold_account_summary WHERE account_id IS NULL
    UNION ALL
    SELECT 23, count(*) FROM (SELECT customer_id FROM gold_customer_risk WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)
    UNION ALL
    SELECT 24 AS rule_id, count(*) AS failures FROM gold_customer_risk WHERE customer_id IS NULL
    UNION ALL
    SELECT 25, count(DISTINCT overall_risk_profile) FROM gold_customer_risk, (SELECT accepted_values AS ok FROM dq_rules WHERE rule_id = 25) WHERE overall_risk_profile IS NOT NULL AND NOT list_contains(ok, overall_risk_profile)
) f ON r.rule_id = f.rule_id
