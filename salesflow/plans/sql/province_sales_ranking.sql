-- Provinces by revenue, from the regional producer's messages.
WITH latest AS (
  SELECT batch_id, max(attempt) AS attempt FROM order_msgs GROUP BY batch_id
), regional AS (
  SELECT *, string_split(value, chr(9)) AS f FROM order_msgs JOIN latest USING (batch_id, attempt)
), orders AS (
  SELECT f[2] AS province, f[3] AS buyer, TRY_CAST(f[1] AS BIGINT) AS amt,
         row_number() OVER (PARTITION BY batch_id, topic_partition, msg_offset ORDER BY received_at, value) AS ck
  FROM regional
  WHERE len(f) = 3 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[2], 'P[0-9][0-9]') AND f[3] <> ''
)
SELECT CAST(row_number() OVER (ORDER BY sum(amt) DESC, province) AS INTEGER) AS rank, province,
       CAST(sum(amt) AS BIGINT) AS amt_sum, count(*) AS order_count, count(DISTINCT buyer) AS buyers
FROM orders WHERE ck = 1 GROUP BY province
