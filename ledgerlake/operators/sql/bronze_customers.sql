SELECT * FROM raw_customers
