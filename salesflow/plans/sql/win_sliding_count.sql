-- Sums of the last four messages after every third message.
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
), numbered AS (
  SELECT amt, row_number() OVER (ORDER BY received_at, topic_partition, msg_offset) AS rn FROM sales
), windows AS (
  SELECT k FROM range(1, (SELECT count(*) FROM numbered) // 3 + 1) t(k)
)
SELECT w.k AS window_id, CAST(sum(n.amt) AS BIGINT) AS win_sum, CAST(count(*) AS INTEGER) AS row_count
FROM windows w JOIN numbered n ON n.rn BETWEEN greatest(1, 3 * w.k - 3) AND 3 * w.k
GROUP BY w.k
