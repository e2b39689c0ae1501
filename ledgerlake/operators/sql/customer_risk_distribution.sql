SELECT customer_segment, overall_risk_profile,
       CAST(count(*) AS BIGINT) AS customer_rows,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(sum(total_volume) AS DECIMAL(38,2)) AS total_volume,
       CAST(count_if(is_active) AS BIGINT) AS active_rows
FROM gold_customer_risk
GROUP BY ALL
