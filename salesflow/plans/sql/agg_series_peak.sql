-- Highest curve point per UTC day, earliest on a tie.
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
), per_second AS (
  SELECT date_trunc('second', received_at) AS ts, sum(amt) AS a FROM orders GROUP BY 1
), curve AS (
  SELECT strftime(ts, '%Y%m%d-%H:%M:%S') AS x_time, ts,
         CAST(sum(a) OVER (ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS amt_sum
  FROM per_second
)
SELECT CAST(ts AS DATE) AS day, max(amt_sum) AS peak_amt, arg_min(x_time, (-amt_sum, ts)) AS peak_time
FROM curve GROUP BY 1
