SELECT order_id, customer_id, order_date, position, item.product_id, item.quantity, item.price
FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS position FROM order_events)
WHERE item.product_id IS NOT NULL
