SELECT currency, account_status,
       CAST(count(*) AS BIGINT) AS accounts,
       CAST(sum(balance) AS DECIMAL(38,2)) AS total_balance,
       CAST(count_if(balance < 0) AS BIGINT) AS negative_accounts,
       CAST(coalesce(sum(balance) FILTER (WHERE balance < 0), 0) AS DECIMAL(38,2)) AS negative_balance
FROM latest_accounts
GROUP BY currency, account_status
