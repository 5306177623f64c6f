handed AS (
  SELECT order_id, max(order_delivered_carrier_date) AS c FROM clean_orders
  WHERE order_delivered_carrier_date IS NOT NULL GROUP BY order_id
),
counts AS (
  SELECT i.seller_id, count(*) AS handed_items, count(*) FILTER (WHERE h.c > i.shipping_deadline) AS breached_items
  FROM clean_order_items i JOIN handed h ON i.order_id = h.order_id
  WHERE i.shipping_deadline IS NOT NULL
  GROUP BY i.seller_id
)
SELECT seller_id, handed_items, breached_items,
       ((2 * breached_items * 10000 + handed_items) // (2 * handed_items)) / 100.0 AS breach_pct
FROM counts
