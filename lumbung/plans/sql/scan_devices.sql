SELECT device_id, device_fingerprint, device_type, os, browser, ip_address, is_flagged FROM customer_devices
