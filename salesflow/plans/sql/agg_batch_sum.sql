-- Revenue per sales batch, 0 when nothing was accepted.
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
), batches AS (
  SELECT DISTINCT batch_id FROM sales_msgs
)
SELECT b.batch_id, CAST(coalesce(sum(s.amt), 0) AS BIGINT) AS amt_sum
FROM batches b LEFT JOIN sales s USING (batch_id) GROUP BY b.batch_id
