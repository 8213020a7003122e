-- Revenue up the city-then-product tree.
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
), nodes AS (
  SELECT city, product, CAST(sum(amt) AS BIGINT) AS amt_sum,
         CAST(2 - grouping(city) - grouping(product) AS INTEGER) AS depth
  FROM sales WHERE city IS NOT NULL AND product IS NOT NULL
  GROUP BY ROLLUP (city, product)
)
SELECT depth, city, product, amt_sum, depth = 2 AS is_leaf,
       CAST(row_number() OVER (
         PARTITION BY depth, CASE WHEN depth = 2 THEN city END
         ORDER BY amt_sum DESC, coalesce(product, city) NULLS FIRST) AS INTEGER) AS sibling_rank
FROM nodes
