SELECT risk_level AS value, CAST(count(*) AS BIGINT) AS n
FROM raw_customers
WHERE risk_level IS NOT NULL AND risk_level NOT IN ('low', 'medium', 'high')
GROUP BY risk_level
