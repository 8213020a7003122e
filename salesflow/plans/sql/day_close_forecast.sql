-- The day's closing revenue as foreseen at every full hour.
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
), days AS (
  SELECT CAST(received_at AS DATE) AS day, sum(amt) AS close_amt FROM orders GROUP BY 1
), marks AS (
  SELECT d.day, h.hour, any_value(d.close_amt) AS close_amt,
         coalesce(sum(o.amt) FILTER (hour(o.received_at) < h.hour), 0) AS so_far_amt
  FROM days d CROSS JOIN range(1, 24) h(hour) JOIN orders o ON CAST(o.received_at AS DATE) = d.day
  GROUP BY d.day, h.hour
)
SELECT m.day, CAST(m.hour AS INTEGER) AS hour, CAST(m.so_far_amt AS BIGINT) AS so_far_amt,
       CASE WHEN sum(e.so_far_amt) > 0 THEN CAST(m.so_far_amt AS DOUBLE) * CAST(sum(e.close_amt) AS DOUBLE) / CAST(sum(e.so_far_amt) AS DOUBLE) END AS forecast_amt,
       CAST(m.close_amt AS BIGINT) AS close_amt
FROM marks m LEFT JOIN marks e ON e.hour = m.hour AND e.day < m.day
GROUP BY m.day, m.hour, m.so_far_amt, m.close_amt
