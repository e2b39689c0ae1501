SELECT * FROM silver_accounts
