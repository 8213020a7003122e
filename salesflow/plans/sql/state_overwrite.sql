-- Shop totals after manual corrections.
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
), puts AS (
  SELECT table_name, row_key, family, qualifier, value, mutation_id AS last_mutation_id
  FROM (SELECT *, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier
                                     ORDER BY written_at DESC, mutation_id DESC) AS rk
        FROM cell_mutations WHERE op = 'put') WHERE rk = 1
), base AS (
  SELECT shop_id AS key, CAST(sum(amt) AS BIGINT) AS value, max(batch_id) AS batch_id
  FROM orders GROUP BY shop_id
), fixes AS (
  SELECT row_key AS key, TRY_CAST(value AS BIGINT) AS value, CAST(999999999 AS BIGINT) AS batch_id
  FROM puts
  WHERE table_name = 'shop_totals' AND family = 'info' AND qualifier = 'shop_amtSum'
    AND regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL
)
SELECT * FROM base WHERE key NOT IN (SELECT key FROM fixes)
UNION ALL SELECT * FROM fixes
