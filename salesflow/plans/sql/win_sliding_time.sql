-- Revenue over four-second windows starting every three seconds.
WITH dedup AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY topic_partition, msg_offset
                                 ORDER BY NOT coalesce(regexp_full_match(string_split(value, ',')[2], '-?[0-9]+')
                                              AND TRY_CAST(string_split(value, ',')[2] AS BIGINT) IS NOT NULL, false),
                                          batch_id, received_at, value) AS rk
    FROM sales_msgs) WHERE rk = 1
), ssplit AS (
  SELECT *, string_split(value, ',') AS f FROM dedup
), sales AS (
  SELECT topic_partition, msg_offset, batch_id, timezone('UTC', received_at) AS received_at,
         substr(f[1], 1, 10) AS day,
         TRY_CAST(f[2] AS BIGINT) AS amt, f[3] AS city, f[4] AS product
  FROM ssplit
  WHERE value IS NOT NULL AND len(f) >= 2 AND regexp_full_match(f[2], '-?[0-9]+')
    AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
), t AS (
  SELECT epoch_us(received_at) AS us, amt FROM sales
), cand AS (
  SELECT (us // 3000000) * 3000000 AS s, us, amt FROM t
  UNION ALL
  SELECT (us // 3000000) * 3000000 - 3000000 AS s, us, amt FROM t
)
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 4000000) AS window_end,
       CAST(sum(amt) AS BIGINT) AS win_sum, count(*) AS row_count
FROM cand WHERE us >= s AND us < s + 4000000 GROUP BY s
