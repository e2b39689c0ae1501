SELECT * FROM raw_accounts
