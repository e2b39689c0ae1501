SELECT * FROM customer_risk_current
