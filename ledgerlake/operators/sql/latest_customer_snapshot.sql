SELECT * FROM latest_customers
