-- A run date loads when every object of it is valid; it then holds all their records, else its old rows.
SELECT d.entity, d.ds,
       CASE WHEN coalesce(c.bad, 0) > 0 THEN 'failed' ELSE 'loaded' END AS status,
       CAST(CASE WHEN coalesce(c.bad, 0) > 0 THEN coalesce(r.n, 0) ELSE coalesce(c.records, 0) END AS BIGINT) AS rows
FROM (SELECT e.entity, CAST(g.ds AS DATE) AS ds
              FROM (VALUES ('customers'), ('accounts'), ('transactions')) e(entity),
                   generate_series((SELECT min(ds) FROM landed_feeds), (SELECT max(ds) FROM landed_feeds), INTERVAL 1 DAY) g(ds)) d
LEFT JOIN (SELECT entity, ds, count_if(status <> 'ok') AS bad, sum(records) AS records
           FROM landing_checks GROUP BY entity, ds) c
  ON c.entity = d.entity AND c.ds = d.ds
LEFT JOIN (SELECT 'customers' AS entity, partition_date AS ds, count(*) AS n FROM raw_customers GROUP BY ALL
           UNION ALL SELECT 'accounts', partition_date, count(*) FROM raw_accounts GROUP BY ALL
           UNION ALL SELECT 'transactions', partition_date, count(*) FROM raw_transactions GROUP BY ALL) r
  ON r.entity = d.entity AND r.ds = d.ds
