SELECT partition_date, signal,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(feed) AS BIGINT) AS feed_true,
       CAST(count_if(rec) AS BIGINT) AS recomputed_true,
       CAST(count_if(feed <> rec) AS BIGINT) AS disagree
FROM (
    SELECT partition_date, 'high_value' AS signal, coalesce(signal_high_value, false) AS feed,
           coalesce(amount > 3 * account_average, false) AS rec FROM recomputed_signals
    UNION ALL
    SELECT partition_date, 'rapid_succession', coalesce(signal_rapid_succession, false),
           coalesce(recomputed_rapid_succession, false) FROM recomputed_signals
    UNION ALL
    SELECT partition_date, 'foreign', coalesce(signal_foreign_transaction, false),
           recomputed_foreign FROM recomputed_signals
)
GROUP BY partition_date, signal
