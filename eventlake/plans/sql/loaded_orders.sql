SELECT kind AS event_type, event_id AS order_id, m ->> 'customer_id' AS customer_id,
  row_time AS order_date, detail AS status, numbers[1].amount AS total_amount,
  list_transform(sent_items, lambda item, i: {
    product_id: item ->> 'product_id', product_name: item ->> 'product_name',
    quantity: numbers[2 * i + 2].whole, price: numbers[2 * i + 1].amount}) AS items,
  {street: address ->> 'street', city: address ->> 'city', country: address ->> 'country'}
    AS shipping_address,
  timezone('UTC', row_time)::date AS order_day
FROM ${checked_feed}
WHERE storable AND route = 'order'
