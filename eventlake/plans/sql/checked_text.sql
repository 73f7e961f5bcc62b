-- Validation and typing of the column "text" of a relation "raw", which the using statement
-- defines. Text that was no UTF-8 is null. Objects are rebuilt back to front, because of repeated
-- keys DuckDB reads the first and the ingestion the last.
WITH parsed AS (
  SELECT *,
    CASE WHEN json_valid(text) AND NOT regexp_matches(
      regexp_replace(text, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
    THEN json(text) END AS doc
  FROM raw
), opened AS (
  SELECT *,
    CASE WHEN json_type(doc) = 'OBJECT' THEN json('{' || coalesce(array_to_string(list_reverse(
      list_transform(list_zip(json_keys(doc), json_extract(doc, '$.*')),
                     lambda pair: to_json(pair[1]) || ':' || pair[2])), ','), '') || '}')
    END AS m
  FROM parsed
), nested AS (
  SELECT *,
    list_transform(
      [m -> 'metadata', m -> 'shipping_address'] || coalesce(json_extract(m, '$.items[*]'), []),
      lambda v: CASE WHEN json_type(v) = 'OBJECT' AND v::varchar <> '{}'
        THEN json('{' || array_to_string(list_reverse(
          list_transform(list_zip(json_keys(v), json_extract(v, '$.*')),
                         lambda pair: to_json(pair[1]) || ':' || pair[2])), ',') || '}')
        ELSE v END) AS parts,
    ['null', 'false', '0', '0.0', '-0.0', '""', '[]', '{}'] AS empties,
    MAP {'OBJECT': 'dict', 'ARRAY': 'list', 'VARCHAR': 'str', 'BIGINT': 'int', 'UBIGINT': 'int',
         'DOUBLE': 'float', 'BOOLEAN': 'bool', 'NULL': 'NoneType'} AS type_names
  FROM opened
), named AS (
  SELECT *, parts[1] AS meta, parts[2] AS address, parts[3:] AS sent_items,
    m ->> 'event_type' AS kind,
    list_filter(['timestamp', 'order_date', 'event_time'],
                lambda f: NOT list_contains(empties, (m -> f)::varchar))[1] AS time_field,
    CASE m ->> 'event_type'
      WHEN 'order' THEN {
        subject: 'Order', table_name: 'orders', choice: 'status', label: 'order status',
        time: 'order_date', allowed: ['delivered', 'pending', 'processing', 'shipped'],
        required: ['order_id', 'customer_id', 'order_date', 'status', 'total_amount', 'items',
                   'shipping_address'],
        typed: ['order_id', 'customer_id', 'order_date', 'total_amount', 'items',
                'shipping_address']}
      WHEN 'inventory' THEN {
        subject: 'Inventory', table_name: 'inventory_logs', choice: 'reason',
        label: 'inventory reason', time: 'timestamp',
        allowed: ['damage', 'restock', 'return', 'sale'],
        required: ['inventory_id', 'product_id', 'warehouse_id', 'quantity_change', 'reason',
                   'timestamp'],
        typed: ['inventory_id', 'product_id', 'warehouse_id', 'quantity_change', 'timestamp']}
      WHEN 'user_activity' THEN {
        subject: 'Activity', table_name: 'user_activity', choice: 'activity_type',
        label: 'activity_type', time: 'timestamp',
        allowed: ['add_to_cart', 'login', 'logout', 'remove_from_cart', 'view_product'],
        required: ['user_id', 'activity_type', 'timestamp'],
        typed: ['user_id', 'ip_address', 'user_agent', 'timestamp', 'metadata']}
    END AS spec
  FROM nested
), examined AS (
  SELECT *, m -> spec.choice AS choice, meta -> 'platform' AS platform,
    list_transform([m -> 'event_type', m -> spec.choice, meta -> 'platform'], lambda v:
      if(json_type(v) = 'DOUBLE', regexp_replace(v, 'e(\d)', 'e+\1'), v ->> '$')) AS spelt,
    list_filter(spec.required, lambda f: coalesce(json_type(m -> f), 'NULL') = 'NULL') AS missing,
    list_filter(['street', 'city', 'country'], lambda f: (address -> f) IS NULL) AS address_lacks,
    list_filter(
      list_transform(sent_items, lambda item, i: {
        position: i - 1, type: type_names[json_type(item)],
        lacks: list_filter(['product_id', 'product_name', 'quantity', 'price'],
                           lambda f: (item -> f) IS NULL)}),
      lambda item: len(item.lacks) > 0)[1] AS bad_item,
    list_transform(
      list_transform([m ->> time_field, m ->> spec.time, m ->> 'ingestion_timestamp'],
        lambda t: regexp_extract(t,
          '^(\d{4}-\d\d-\d\d)(?:[T ]([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.(\d+))?)?'
          || '(?:Z|([+-])(\d\d):([0-5]\d))?)?$', ['d', 'h', 'm', 's', 'f', 'sign', 'zh', 'zm'])),
      lambda t: CASE WHEN t.zh || t.zm <= '1800' AND t.d >= '0001' THEN make_timestamptz(
        epoch_us(try_cast(t.d AS date)) + rpad(t.f, 6, '0')::bigint + 1000000 * (
          ('0' || t.h)::bigint * 3600 + ('0' || t.m)::bigint * 60 + ('0' || t.s)::bigint
          - (t.sign || '60')::bigint * (('0' || t.zh)::bigint * 60 + ('0' || t.zm)::bigint)))
      END) AS times,
    list_transform(
      [m -> 'total_amount', m -> 'quantity_change']
        || flatten(list_transform(sent_items, lambda item: [item -> 'price', item -> 'quantity'])),
      lambda v: CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                       OR regexp_matches(v::varchar, '^"-?\d+(\.\d+)?"$') THEN {
        amount: (v ->> '$')::double,
        whole: CASE WHEN (v ->> '$')::double % 1 = 0 THEN try_cast(v ->> '$' AS bigint) END}
      END) AS numbers
  FROM named
), judged AS (
  SELECT *,
    CASE
      WHEN text IS NULL THEN ['UnicodeDecodeError', 'Invalid UTF-8']
      WHEN doc IS NULL THEN ['JSONDecodeError', 'Malformed JSON']
      WHEN m IS NULL THEN ['AttributeError',
        format('''{}'' object has no attribute ''get''', type_names[json_type(doc)])]
      WHEN coalesce(list_contains(empties, (m -> 'event_type')::varchar), true)
        THEN ['ValueError', 'Missing required field: event_type']
      WHEN json_type(m -> time_field) <> 'VARCHAR' THEN ['AttributeError',
        format('''{}'' object has no attribute ''replace''', type_names[json_type(m -> time_field)])]
      WHEN spec IS NULL THEN ['ValueError', 'Unknown event_type: ' || spelt[1]]
    END AS envelope_error,
    CASE
      WHEN len(missing) > 0 THEN ['ValueError',
        spec.subject || ' missing required fields: ' || array_to_string(missing, ', ')]
      WHEN json_type(choice) IN ('ARRAY', 'OBJECT')
        THEN ['TypeError', format('unhashable type: ''{}''', type_names[json_type(choice)])]
      WHEN NOT list_contains(spec.allowed, choice ->> '$') THEN ['ValueError',
        format('Invalid {} ''{}''. Must be one of: {}',
               spec.label, spelt[2], array_to_string(spec.allowed, ', '))]
      WHEN kind = 'order' THEN CASE
        WHEN len(sent_items) = 0 THEN ['ValueError', 'Order must have at least one item']
        WHEN bad_item.type IN ('int', 'float', 'bool', 'NoneType')
          THEN ['TypeError', format('argument of type ''{}'' is not iterable', bad_item.type)]
        WHEN bad_item IS NOT NULL THEN ['ValueError',
          format('Order item[{}] missing required fields: {}',
                 bad_item.position, array_to_string(bad_item.lacks, ', '))]
        WHEN json_type(address) <> 'OBJECT'
          THEN ['ValueError', 'shipping_address must be an object']
        WHEN len(address_lacks) > 0 THEN ['ValueError',
          'shipping_address missing required fields: ' || array_to_string(address_lacks, ', ')]
        END
      WHEN kind = 'inventory'
        AND json_type(m -> 'quantity_change') IN ('VARCHAR', 'ARRAY', 'OBJECT') THEN ['ValueError',
        'quantity_change must be numeric, got ' || type_names[json_type(m -> 'quantity_change')]]
      WHEN kind = 'user_activity' AND NOT list_contains(empties, platform::varchar) THEN CASE
        WHEN json_type(platform) IN ('ARRAY', 'OBJECT')
          THEN ['TypeError', format('unhashable type: ''{}''', type_names[json_type(platform)])]
        WHEN (platform ->> '$') NOT IN ('web', 'mobile', 'tablet') THEN ['ValueError', format(
          'Invalid platform ''{}'' in metadata. Must be one of: mobile, tablet, web', spelt[3])]
        END
    END AS own_error,
    list_filter(spec.typed, lambda f: NOT coalesce(CASE
      WHEN f = spec.time THEN times[2] IS NOT NULL
      WHEN f = 'total_amount' THEN numbers[1] IS NOT NULL
      WHEN f = 'quantity_change' THEN numbers[2].whole IS NOT NULL
      WHEN f = 'items' THEN list_bool_and(list_transform(sent_items, lambda item, i:
        json_type(item -> 'product_id') = 'VARCHAR'
        AND json_type(item -> 'product_name') = 'VARCHAR'
        AND numbers[2 * i + 1] IS NOT NULL AND numbers[2 * i + 2].whole IS NOT NULL))
      WHEN f = 'shipping_address' THEN list_bool_and(list_transform(
        ['street', 'city', 'country'], lambda part: json_type(address -> part) = 'VARCHAR'))
      WHEN coalesce(json_type(m -> f), 'NULL') = 'NULL' THEN true
      WHEN f = 'metadata' THEN json_type(meta) = 'OBJECT'
        AND coalesce(json_type(meta -> 'session_id'), 'NULL') IN ('NULL', 'VARCHAR')
        AND coalesce(json_type(platform), 'NULL') IN ('NULL', 'VARCHAR')
      ELSE json_type(m -> f) = 'VARCHAR' END, false))[1] AS unfit_field
  FROM examined
), routed AS (
  SELECT *, coalesce(envelope_error, own_error) AS error FROM judged
)
SELECT * EXCLUDE (doc, parts, empties, type_names, spec, times, error),
  if(error IS NULL, kind, 'error') AS route,
  CASE WHEN envelope_error IS NOT NULL THEN 'envelope' WHEN error IS NOT NULL THEN kind END
    AS error_stage,
  error[1] AS error_type, error[2] AS error_message,
  if(error IS NULL, spec.table_name, NULL) AS table_name,
  if(error IS NULL, unfit_field, NULL) AS bad_field,
  error IS NULL AND unfit_field IS NULL AS storable,
  times[1] AS read_time, if(times[1] IS NULL, 'fallback', time_field) AS time_source,
  if(json_type(m -> spec.required[1]) = 'VARCHAR', m ->> spec.required[1], NULL) AS event_id,
  choice ->> '$' AS detail, times[2] AS row_time, times[3] AS sent_stamp
FROM routed
