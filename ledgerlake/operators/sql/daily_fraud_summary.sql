SELECT partition_date,
       CAST(count(*) AS BIGINT) AS transactions,
       CAST(count_if(risk_classification = 'clean') AS BIGINT) AS clean,
       CAST(count_if(risk_classification = 'suspicious') AS BIGINT) AS suspicious,
       CAST(count_if(risk_classification = 'high_risk') AS BIGINT) AS high_risk,
       CAST(count_if(is_fraud_flagged) AS BIGINT) AS flagged,
       CAST(sum(amount) AS DECIMAL(38,2)) AS volume,
       CAST(coalesce(sum(amount) FILTER (WHERE is_fraud_flagged), 0) AS DECIMAL(38,2)) AS flagged_volume,
       CAST(((20000 * count_if(is_fraud_flagged) + count(*)) // (2 * count(*))) * 0.01 AS DECIMAL(5,2)) AS fraud_rate_pct
FROM gold_transactions_flagged
GROUP BY partition_date
