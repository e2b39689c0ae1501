, states AS (
    SELECT customer_id, partition_date, full_name, email, phone, date_of_birth, address, risk_level, customer_segment,
           created_at, is_active
    FROM silver_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id, partition_date ORDER BY
        full_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, date_of_birth DESC NULLS LAST,
        address DESC NULLS LAST, risk_level DESC NULLS LAST, customer_segment DESC NULLS LAST,
        created_at DESC NULLS LAST, is_active DESC NULLS LAST) = 1
), changes AS (
    SELECT *, lag(partition_date) OVER w IS NULL
        OR full_name IS DISTINCT FROM lag(full_name) OVER w OR email IS DISTINCT FROM lag(email) OVER w
        OR phone IS DISTINCT FROM lag(phone) OVER w OR date_of_birth IS DISTINCT FROM lag(date_of_birth) OVER w
        OR address IS DISTINCT FROM lag(address) OVER w OR risk_level IS DISTINCT FROM lag(risk_level) OVER w
        OR customer_segment IS DISTINCT FROM lag(customer_segment) OVER w
        OR created_at IS DISTINCT FROM lag(created_at) OVER w OR is_active IS DISTINCT FROM lag(is_active) OVER w AS changed
    FROM states WINDOW w AS (PARTITION BY customer_id ORDER BY partition_date)
)
SELECT customer_id, full_name, email, phone, date_of_birth, address, risk_level, customer_segment, created_at, is_active,
       partition_date AS valid_from,
       CAST(lead(partition_date) OVER w - INTERVAL 1 DAY AS DATE) AS valid_to,
       lead(partition_date) OVER w IS NULL AS is_current
FROM changes WHERE changed WINDOW w AS (PARTITION BY customer_id ORDER BY partition_date)
