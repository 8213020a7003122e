-- Totals after a stopped run is taken up again: its unfinished batch is undone first.
-- Walks every shop's batches one by one; the batch of its stamp counts as one even if
-- it brings the shop nothing.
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
), feed_batches AS (
  SELECT DISTINCT batch_id FROM order_msgs
),
visits AS (
  SELECT key, batch_id, delta, row_number() OVER (PARTITION BY key ORDER BY batch_id) AS visit
  FROM (SELECT key, batch_id, delta FROM deltas
        UNION ALL
        SELECT s.shop_id, s.batch_id, NULL FROM stored_totals s SEMI JOIN feed_batches b ON b.batch_id = s.batch_id
        WHERE NOT EXISTS (SELECT 1 FROM deltas d WHERE d.key = s.shop_id AND d.batch_id = s.batch_id))
), steps AS (
  SELECT coalesce(s.shop_id, k.key) AS key, CAST(0 AS BIGINT) AS visit, s.value, s.prev_value, s.batch_id
  FROM stored_totals s FULL JOIN (SELECT DISTINCT key FROM deltas) k ON s.shop_id = k.key
  UNION ALL
  SELECT p.key, v.visit,
         CASE WHEN v.delta IS NULL THEN CASE WHEN p.batch_id = v.batch_id THEN p.prev_value ELSE p.value END
              ELSE coalesce(CASE WHEN p.batch_id = v.batch_id THEN p.prev_value ELSE p.value END, 0) + v.delta END,
         NULL, CASE WHEN v.delta IS NULL AND p.batch_id <> v.batch_id THEN p.batch_id WHEN v.delta IS NOT NULL THEN v.batch_id END
  FROM steps p JOIN visits v ON v.key = p.key AND v.visit = p.visit + 1
), last AS (
  SELECT key, max_by({'value': value}, visit) AS row FROM steps GROUP BY key
)
SELECT key, row.value AS value FROM last WHERE row.value IS NOT NULL
