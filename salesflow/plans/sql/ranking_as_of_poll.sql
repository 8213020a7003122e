-- The top ten shops over all batches committed when each ranking poll arrived.
WITH latest AS (
  SELECT batch_id, max(attempt) AS attempt FROM order_msgs GROUP BY batch_id
), committed AS (
  SELECT * FROM (
    SELECT m.batch_id, m.attempt, m.topic_partition, m.msg_offset, m.value,
           timezone('UTC', m.received_at) AS received_at,
           row_number() OVER (PARTITION BY m.batch_id, m.attempt, m.topic_partition, m.msg_offset
                              ORDER BY NOT coalesce(regexp_full_match(string_split(m.value, chr(9))[1], '[0-9]+')
                                           AND regexp_full_match(string_split(m.value, chr(9))[2], '[+-]?[0-9]+')
                                           AND TRY_CAST(string_split(m.value, chr(9))[2] AS BIGINT) IS NOT NULL, false),
                                       m.received_at, m.value) AS ck
    FROM order_msgs m JOIN latest l ON m.batch_id = l.batch_id AND m.attempt = l.attempt)
  WHERE ck = 1
), csplit AS (
  SELECT *, string_split(value, chr(9)) AS f FROM committed
), cparsed AS (
  SELECT *, CASE WHEN value IS NULL THEN 'null' WHEN len(f) < 2 THEN 'short'
                 WHEN NOT regexp_full_match(f[1], '[0-9]+') THEN 'shop'
                 WHEN NOT regexp_full_match(f[2], '[+-]?[0-9]+') OR TRY_CAST(f[2] AS BIGINT) IS NULL
                   THEN 'amount' END AS reason
  FROM csplit
), orders AS (
  SELECT batch_id, attempt, topic_partition, msg_offset, received_at,
         f[1] AS shop_id, TRY_CAST(f[2] AS BIGINT) AS amt
  FROM cparsed WHERE reason IS NULL
), read AS (
  SELECT batch_id, max(received_at) AS last_read FROM order_msgs JOIN latest USING (batch_id, attempt) GROUP BY batch_id
), commits AS (
  SELECT batch_id, max(last_read) OVER (ORDER BY batch_id) AS committed_at FROM read
), seen AS (
  SELECT request_id, max(batch_id) AS upto
  FROM poll_requests JOIN commits ON committed_at <= requested_at WHERE function_name = 'shop_ranking' GROUP BY request_id
), sums AS (
  SELECT upto, shop_id, CAST(sum(amt) AS BIGINT) AS amt_sum
  FROM (SELECT DISTINCT upto FROM seen) JOIN (SELECT batch_id, shop_id, sum(amt) AS amt FROM orders GROUP BY ALL) ON batch_id <= upto
  GROUP BY upto, shop_id
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY upto ORDER BY amt_sum DESC, shop_id) AS INTEGER) AS rank FROM sums
)
SELECT request_id, rank, shop_id, shop_name, amt_sum
FROM seen JOIN ranked USING (upto) LEFT JOIN shop_names USING (shop_id) WHERE rank <= 10
