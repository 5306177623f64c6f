SELECT o.year, o.month,
       count(*) FILTER (WHERE p.payment_method = 'Credit Card') AS credit_card,
       count(*) FILTER (WHERE p.payment_method = 'Boleto') AS boleto,
       count(*) FILTER (WHERE p.payment_method = 'Voucher') AS voucher,
       count(*) FILTER (WHERE p.payment_method = 'Debit Card') AS debit_card,
       count(*) FILTER (WHERE p.payment_method = 'Other') AS other,
       count(*) AS total
FROM clean_payments p JOIN clean_orders o ON p.order_id = o.order_id
GROUP BY ALL
