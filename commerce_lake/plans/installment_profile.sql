sums AS (
  SELECT payment_method, payment_installments, count(*) AS payments,
         sum(CAST(payment_amount AS DECIMAL(38,6))) AS s
  FROM clean_payments GROUP BY ALL
)
SELECT payment_method, payment_installments, payments, CAST(round(s, 2) AS DOUBLE) AS total_amount,
       sign(s) * ((2 * abs(CAST(s * 1000000 AS HUGEINT)) + payments * 10000) // (2 * payments * 10000)) / 100.0 AS avg_amount
FROM sums
