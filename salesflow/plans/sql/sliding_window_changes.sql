-- What enters and expires in four-second windows that start every three seconds: each
-- window against the one before.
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
), near AS (
  SELECT (us // 3000000 + k) * 3000000 AS s, us, amt FROM t CROSS JOIN (SELECT unnest([-2, -1, 0, 1, 2]) AS k)
), told AS (
  SELECT s, amt, us >= s AND us < s + 4000000 AS inside, us >= s - 3000000 AND us < s + 1000000 AS before FROM near
)
SELECT make_timestamp(s) AS window_start,
       count(*) FILTER (inside AND NOT before) AS entered_count,
       CAST(coalesce(sum(amt) FILTER (inside AND NOT before), 0) AS BIGINT) AS entered_amt,
       count(*) FILTER (before AND NOT inside) AS expired_count,
       CAST(coalesce(sum(amt) FILTER (before AND NOT inside), 0) AS BIGINT) AS expired_amt,
       CAST(coalesce(sum(amt) FILTER (inside AND NOT before), 0) - coalesce(sum(amt) FILTER (before AND NOT inside), 0) AS BIGINT) AS delta,
       CAST(coalesce(sum(amt) FILTER (inside), 0) AS BIGINT) AS win_sum
FROM told WHERE inside OR before GROUP BY s
