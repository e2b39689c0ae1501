SELECT * FROM gold_customer_risk
