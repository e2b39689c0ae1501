SELECT * FROM gold_account_summary
