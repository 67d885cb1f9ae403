SELECT customer_id, full_name, city, province, account_type, registered_at FROM customers
