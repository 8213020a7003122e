-- Stored totals after the committed batches; a shop stamped with a batch skips it.
-- Walks every shop's batches one by one.
WITH RECURSIVE latest AS (
  SELECT batch_id, max(attempt) AS attempt FROM order_msgs GROUP BY batch_id
), parsed AS (
  SELECT m.batch_id, m.topic_partition, m.msg_offset, m.received_at, m.value, string_split(m.value, chr(9)) AS f
  FROM order_msgs m JOIN latest l ON m.batch_id = l.batch_id AND m.attempt = l.attempt
), accepted AS (
  SELECT batch_id, f[1] AS key, TRY_CAST(f[2] AS BIGINT) AS amt,
         row_number() OVER (PARTITION BY batch_id, topic_partition, msg_offset ORDER BY received_at, value) AS copy
  FROM parsed
  WHERE len(f) >= 2 AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[2], '[+-]?[0-9]+')
    AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
), deltas AS (
  SELECT key, batch_id, CAST(sum(amt) AS BIGINT) AS delta,
         row_number() OVER (PARTITION BY key ORDER BY batch_id) AS step
  FROM accepted WHERE copy = 1 GROUP BY key, batch_id
),
steps AS (
  SELECT coalesce(s.shop_id, k.key) AS key, CAST(0 AS BIGINT) AS step, coalesce(s.value, 0) AS value, s.batch_id
  FROM stored_totals s FULL JOIN (SELECT DISTINCT key FROM deltas) k ON s.shop_id = k.key
  UNION ALL
  SELECT p.key, d.step, CASE WHEN p.batch_id = d.batch_id THEN p.value ELSE p.value + d.delta END, d.batch_id
  FROM steps p JOIN deltas d ON d.key = p.key AND d.step = p.step + 1
)
SELECT key, arg_max(value, step) AS value, arg_max(batch_id, step) AS batch_id FROM steps GROUP BY key
