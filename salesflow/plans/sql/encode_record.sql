-- Accepted orders re-encoded as tab-delimited messages.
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
)
SELECT topic_partition, msg_offset, attempt, shop_id || chr(9) || CAST(amt AS VARCHAR) AS value
FROM accepted
