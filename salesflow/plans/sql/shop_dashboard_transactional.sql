-- Shop totals when repeated deliveries of a stamped batch are skipped.
WITH osplit AS (
  SELECT *, string_split(value, chr(9)) AS f FROM order_msgs
), parsed AS (
  SELECT *, CASE WHEN value IS NULL THEN 'null' WHEN len(f) < 2 THEN 'short'
                 WHEN NOT regexp_full_match(f[1], '[0-9]+') THEN 'shop'
                 WHEN NOT regexp_full_match(f[2], '[+-]?[0-9]+') OR TRY_CAST(f[2] AS BIGINT) IS NULL
                   THEN 'amount' END AS reason
  FROM osplit
), accepted AS (
  SELECT topic_partition, msg_offset, batch_id, attempt, f[1] AS shop_id,
         TRY_CAST(f[2] AS BIGINT) AS amt
  FROM parsed WHERE reason IS NULL
), copies AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, attempt, topic_partition, msg_offset
                                 ORDER BY reason IS NOT NULL, received_at, value) AS ck
    FROM parsed) WHERE ck = 1
), deliveries AS (
  SELECT batch_id, attempt, topic_partition, msg_offset, f[1] AS shop_id,
         TRY_CAST(f[2] AS BIGINT) AS amt
  FROM copies WHERE reason IS NULL
), per_delivery AS (
  SELECT shop_id, batch_id, attempt, sum(amt) AS delta FROM deliveries GROUP BY ALL
), first_touch AS (
  SELECT shop_id, batch_id, arg_min(delta, attempt) AS delta FROM per_delivery GROUP BY ALL
)
SELECT shop_id AS key, CAST(sum(delta) AS BIGINT) AS value, max(batch_id) AS batch_id
FROM first_touch GROUP BY shop_id
