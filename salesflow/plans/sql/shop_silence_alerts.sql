-- Shops that sold nothing for more than ten minutes after an order.
WITH latest AS (
  SELECT batch_id, max(attempt) AS attempt FROM order_msgs GROUP BY batch_id
), accepted AS (
  SELECT string_split(m.value, chr(9))[1] AS shop_id, timezone('UTC', m.received_at) AS received_at,
         row_number() OVER (PARTITION BY m.batch_id, topic_partition, msg_offset ORDER BY received_at, value) AS copy
  FROM order_msgs m JOIN latest l ON m.batch_id = l.batch_id AND m.attempt = l.attempt
  WHERE regexp_full_match(string_split(m.value, chr(9))[1], '[0-9]+') AND regexp_full_match(string_split(m.value, chr(9))[2], '[+-]?[0-9]+')
    AND TRY_CAST(string_split(m.value, chr(9))[2] AS BIGINT) IS NOT NULL
), pairs AS (
  SELECT shop_id, received_at AS last_order_at, lead(received_at) OVER (PARTITION BY shop_id ORDER BY received_at) AS resumed_at
  FROM accepted WHERE copy = 1
)
SELECT shop_id, last_order_at, last_order_at + INTERVAL 10 MINUTE AS alert_at, resumed_at
FROM pairs
WHERE coalesce(resumed_at, (SELECT timezone('UTC', max(received_at)) FROM order_msgs)) > last_order_at + INTERVAL 10 MINUTE
