ids AS (SELECT DISTINCT customer_id FROM order_headers)
SELECT ids.customer_id,
       CASE WHEN coalesce(s.nans, 0) > 0 THEN CAST('NaN' AS DOUBLE)
            WHEN coalesce(s.n, 0) = 0 THEN NULL
            ELSE sign(s.s) * ((2 * abs(CAST(s.s * 1000000 AS HUGEINT)) + s.n * 10000) // (2 * s.n * 10000)) / 100.0
       END AS average_ticket,
       coalesce(s.payments_credit_card, 0) AS payments_credit_card,
       coalesce(s.payments_boleto, 0) AS payments_boleto,
       coalesce(s.payments_voucher, 0) AS payments_voucher,
       coalesce(s.payments_debit_card, 0) AS payments_debit_card
FROM ids LEFT JOIN raw_payment_stats s ON ids.customer_id IS NOT DISTINCT FROM s.customer_id
