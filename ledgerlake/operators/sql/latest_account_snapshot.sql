SELECT * FROM latest_accounts
