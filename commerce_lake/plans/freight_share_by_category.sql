sums AS (
  SELECT p.product_category_name, count(*) AS items,
         sum(CAST(i.price AS DECIMAL(38,6))) AS sp, sum(CAST(i.freight_cost AS DECIMAL(38,6))) AS sf
  FROM clean_order_items i JOIN clean_products p ON i.product_id = p.product_id
  GROUP BY ALL
)
SELECT product_category_name, items,
       CAST(round(sp, 2) AS DOUBLE) AS total_price, CAST(round(sf, 2) AS DOUBLE) AS total_freight,
       CASE WHEN sp = 0 THEN NULL
            ELSE sign(sf) * sign(sp) * ((2 * abs(CAST(sf * 1000000 AS HUGEINT)) * 10000 + abs(CAST(sp * 1000000 AS HUGEINT)))
                  // (2 * abs(CAST(sp * 1000000 AS HUGEINT)))) / 100.0 END AS freight_share_pct
FROM sums
