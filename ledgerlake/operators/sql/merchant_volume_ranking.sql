SELECT merchant_category, CAST(rank AS INTEGER) AS rank, merchant_name, completed_volume, transactions FROM (
    SELECT merchant_category, merchant_name,
           CAST(sum(amount) AS DECIMAL(38,2)) AS completed_volume,
           CAST(count(*) AS BIGINT) AS transactions,
           row_number() OVER (PARTITION BY merchant_category ORDER BY sum(amount) DESC, merchant_name) AS rank
    FROM silver_transactions
    WHERE transaction_status = 'completed' AND merchant_name IS NOT NULL AND merchant_category IS NOT NULL
    GROUP BY merchant_category, merchant_name
) WHERE rank <= 10
