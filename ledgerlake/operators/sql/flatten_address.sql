SELECT customer_id, partition_date, replace(address, chr(10), ', ') AS address
FROM raw_customers
