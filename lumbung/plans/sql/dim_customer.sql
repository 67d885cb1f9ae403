SELECT CAST(row_number() OVER (ORDER BY (('0x' || substr(md5(COALESCE(CAST(customer_id AS VARCHAR), chr(0))), 1, 8))::BIGINT % 65536), customer_id) AS BIGINT) AS customer_id,
       customer_id AS source_customer_id, full_name, city, province, account_type,
       TRUE AS is_active, CAST(registered_at AS DATE) AS registered_date
FROM customers
