-- Silver tables and the located-order base, as DuckDB common table
-- expressions over the raw tables.  Query files continue this WITH list.
clean_orders AS (
  SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
         order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
         CAST(floor((epoch(order_approved_at) - epoch(order_purchase_timestamp)) / 60) AS BIGINT) AS approval_time_minutes,
         CAST(year(order_purchase_timestamp) AS INTEGER) AS year,
         CAST(month(order_purchase_timestamp) AS INTEGER) AS month
  FROM order_headers
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
),
clean_order_items AS (
  SELECT order_id, order_item_id AS item_id, product_id, seller_id, shipping_limit_date AS shipping_deadline,
         price, freight_cost,
         CAST(round(CAST(price AS DECIMAL(38,6)) + CAST(freight_cost AS DECIMAL(38,6)), 2) AS DOUBLE) AS total_value
  FROM (
    SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date,
           CASE WHEN price IS NULL OR isnan(price) THEN 0.0 ELSE price END AS price,
           CASE WHEN freight_value IS NULL OR isnan(freight_value) THEN 0.0 ELSE freight_value END AS freight_cost,
           row_number() OVER (PARTITION BY order_id, order_item_id
                              ORDER BY product_id ASC NULLS LAST, seller_id ASC NULLS LAST,
                                       shipping_limit_date ASC NULLS LAST, price ASC NULLS LAST,
                                       freight_value ASC NULLS LAST) AS rn
    FROM order_items)
  WHERE rn = 1
),
clean_payments AS (
  SELECT order_id,
         CASE payment_type WHEN 'credit_card' THEN 'Credit Card' WHEN 'boleto' THEN 'Boleto'
              WHEN 'voucher' THEN 'Voucher' WHEN 'debit_card' THEN 'Debit Card' ELSE 'Other' END AS payment_method,
         CAST(round(CAST(CASE WHEN payment_value IS NULL OR isnan(payment_value) THEN 0.0 ELSE payment_value END
                         AS DECIMAL(38,6)), 2) AS DOUBLE) AS payment_amount,
         coalesce(payment_installments, 0) AS payment_installments
  FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, payment_sequential
                                 ORDER BY payment_type ASC NULLS LAST, payment_installments ASC NULLS LAST,
                                          payment_value ASC NULLS LAST) AS rn
    FROM order_payments)
  WHERE rn = 1
),
clean_products AS (
  SELECT product_id, product_category_name, product_weight_g, product_volume_cm3,
         CASE WHEN product_volume_cm3 <= 1000 THEN 'Small' WHEN product_volume_cm3 <= 10000 THEN 'Medium'
              ELSE 'Large' END AS product_size_category
  FROM (
    SELECT product_id, product_category_name,
           greatest(coalesce(product_weight_g, 0), 0) AS product_weight_g,
           coalesce(product_length_cm, 0) * coalesce(product_height_cm, 0) * coalesce(product_width_cm, 0) AS product_volume_cm3
    FROM (
      SELECT *, row_number() OVER (PARTITION BY product_id
                                   ORDER BY product_category_name ASC NULLS LAST, product_photos_qty ASC NULLS LAST,
                                            product_weight_g ASC NULLS LAST, product_length_cm ASC NULLS LAST,
                                            product_height_cm ASC NULLS LAST, product_width_cm ASC NULLS LAST) AS rn
      FROM products)
    WHERE rn = 1)
),
unique_sellers AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY seller_id
                                 ORDER BY seller_zip_code_prefix ASC NULLS LAST, seller_city ASC NULLS LAST,
                                          seller_state ASC NULLS LAST) AS rn
    FROM sellers)
  WHERE rn = 1
),
clean_sellers AS (
  SELECT seller_id, coalesce(seller_city, 'unknown') AS city, coalesce(seller_state, 'unknown') AS state,
         CASE WHEN seller_state IN ('AC','AP','AM','PA','RO','RR','TO') THEN 'Norte'
              WHEN seller_state IN ('AL','BA','CE','MA','PB','PE','PI','RN','SE') THEN 'Nordeste'
              WHEN seller_state IN ('DF','GO','MS','MT') THEN 'Centro-Oeste'
              WHEN seller_state IN ('ES','MG','RJ','SP') THEN 'Sudeste'
              WHEN seller_state IN ('PR','RS','SC') THEN 'Sul'
              ELSE 'Unknown' END AS region
  FROM unique_sellers
),
clean_reviews AS (
  SELECT DISTINCT review_id, order_id, review_score FROM order_reviews
),
unique_customers AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id
                                 ORDER BY customer_unique_id ASC NULLS LAST, customer_zip_code_prefix ASC NULLS LAST,
                                          customer_city ASC NULLS LAST, customer_state ASC NULLS LAST) AS rn
    FROM customers)
  WHERE rn = 1
),
raw_order_stats AS (
  SELECT customer_id, count(DISTINCT order_id) AS total_orders,
         count(*) FILTER (WHERE order_status = 'delivered') AS delivered_orders
  FROM order_headers WHERE customer_id IS NOT NULL GROUP BY customer_id
),
raw_payment_stats AS (
  SELECT o.customer_id,
         sum(CAST(CASE WHEN NOT isnan(p.payment_value) THEN p.payment_value END AS DECIMAL(38,6))) AS s,
         count(p.payment_value) AS n,
         count(*) FILTER (WHERE isnan(p.payment_value)) AS nans,
         count(*) FILTER (WHERE p.payment_type = 'credit_card') AS payments_credit_card,
         count(*) FILTER (WHERE p.payment_type = 'boleto') AS payments_boleto,
         count(*) FILTER (WHERE p.payment_type = 'voucher') AS payments_voucher,
         count(*) FILTER (WHERE p.payment_type = 'debit_card') AS payments_debit_card
  FROM order_headers o JOIN order_payments p ON o.order_id = p.order_id
  GROUP BY o.customer_id
),
customer_profile AS (
  SELECT c.customer_id, c.customer_unique_id,
         coalesce(c.customer_city, 'unknown') AS city,
         coalesce(c.customer_state, 'unknown') AS state,
         CASE WHEN c.customer_state IN ('AC','AP','AM','PA','RO','RR','TO') THEN 'Norte'
              WHEN c.customer_state IN ('AL','BA','CE','MA','PB','PE','PI','RN','SE') THEN 'Nordeste'
              WHEN c.customer_state IN ('DF','GO','MS','MT') THEN 'Centro-Oeste'
              WHEN c.customer_state IN ('ES','MG','RJ','SP') THEN 'Sudeste'
              WHEN c.customer_state IN ('PR','RS','SC') THEN 'Sul'
              ELSE 'Unknown' END AS region,
         coalesce(os.total_orders, 0) AS total_orders,
         coalesce(os.delivered_orders, 0) AS delivered_orders,
         CASE WHEN coalesce(ps.nans, 0) > 0 OR coalesce(ps.n, 0) = 0 THEN 0.0
              ELSE sign(ps.s) * ((2 * abs(CAST(ps.s * 1000000 AS HUGEINT)) + ps.n * 10000) // (2 * ps.n * 10000)) / 100.0
         END AS average_ticket,
         coalesce(ps.payments_credit_card, 0) AS payments_credit_card,
         coalesce(ps.payments_boleto, 0) AS payments_boleto,
         coalesce(ps.payments_voucher, 0) AS payments_voucher,
         coalesce(ps.payments_debit_card, 0) AS payments_debit_card
  FROM unique_customers c
  LEFT JOIN raw_order_stats os ON c.customer_id = os.customer_id
  LEFT JOIN raw_payment_stats ps ON c.customer_id = ps.customer_id
),
located_periods AS (
  SELECT o.order_id, p.region, p.state, p.city, o.year, o.month
  FROM clean_orders o JOIN customer_profile p ON o.customer_id = p.customer_id
)
