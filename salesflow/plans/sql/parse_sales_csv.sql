-- Every sales feed row parsed, or its first broken rule.
WITH ssplit AS (
  SELECT *, string_split(value, ',') AS f FROM sales_msgs
), parsed AS (
  SELECT *, CASE WHEN value IS NULL THEN 'null' WHEN len(f) < 2 THEN 'short'
                 WHEN NOT regexp_full_match(f[2], '-?[0-9]+') OR TRY_CAST(f[2] AS BIGINT) IS NULL
                   THEN 'amount' END AS reason
  FROM ssplit
)
SELECT topic_partition, msg_offset, batch_id, timezone('UTC', received_at) AS received_at,
       CASE WHEN reason IS NULL THEN substr(f[1], 1, 10) END AS day,
       CASE WHEN reason IS NULL AND regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(f[1], '%Y-%m-%d %H:%M:%S') END AS event_ts,
       CASE WHEN reason IS NULL THEN TRY_CAST(f[2] AS BIGINT) END AS amt,
       CASE WHEN reason IS NULL THEN f[3] END AS city,
       CASE WHEN reason IS NULL THEN f[4] END AS product,
       reason
FROM parsed
