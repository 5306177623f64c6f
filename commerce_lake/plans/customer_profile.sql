SELECT * FROM customer_profile
