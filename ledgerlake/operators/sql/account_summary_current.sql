SELECT * FROM account_summary_current
