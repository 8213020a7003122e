-- Exact percentiles of the delay between producer and dashboard, per topic partition and hour.
WITH latest AS (
  SELECT batch_id, max(attempt) AS attempt FROM order_msgs GROUP BY batch_id
), committed AS (
  SELECT * FROM (
    SELECT m.batch_id, m.attempt, m.topic_partition, m.msg_offset, m.value,
           timezone('UTC', m.produced_at) AS produced_at, timezone('UTC', m.received_at) AS received_at,
           row_number() OVER (PARTITION BY m.batch_id, m.attempt, m.topic_partition, m.msg_offset
                              ORDER BY NOT coalesce(regexp_full_match(string_split(m.value, chr(9))[1], '[0-9]+')
                                           AND regexp_full_match(string_split(m.value, chr(9))[2], '[+-]?[0-9]+')
                                           AND TRY_CAST(string_split(m.value, chr(9))[2] AS BIGINT) IS NOT NULL, false),
                                       m.received_at, m.value, m.produced_at NULLS LAST) AS ck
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
  SELECT batch_id, attempt, topic_partition, msg_offset, received_at, produced_at,
         f[1] AS shop_id, TRY_CAST(f[2] AS BIGINT) AS amt
  FROM cparsed WHERE reason IS NULL
), delays AS (
  SELECT topic_partition, date_trunc('hour', received_at) AS hour, epoch_us(received_at) - epoch_us(produced_at) AS delay
  FROM orders WHERE produced_at IS NOT NULL
)
SELECT topic_partition, hour, count(*) AS order_count, quantile_disc(delay, 0.5) AS p50_us,
       quantile_disc(delay, 0.95) AS p95_us, quantile_disc(delay, 0.99) AS p99_us,
       count(*) FILTER (delay > 2000000) AS late_count
FROM delays GROUP BY topic_partition, hour
