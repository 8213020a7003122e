-- Per topic partition: rows, accepted, distinct shops and hottest shop.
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
), per_part AS (
  SELECT topic_partition, count(*) AS row_count,
         count(*) FILTER (WHERE reason IS NULL) AS accepted_count
  FROM parsed GROUP BY topic_partition
), per_shop AS (
  SELECT topic_partition, shop_id, count(*) AS n FROM accepted GROUP BY topic_partition, shop_id
), hottest AS (
  SELECT topic_partition, count(*) AS distinct_shops,
         arg_min(shop_id, (-n, shop_id)) AS top_shop, max(n) AS top_n
  FROM per_shop GROUP BY topic_partition
)
SELECT p.topic_partition, p.row_count, p.accepted_count,
       CAST(coalesce(h.distinct_shops, 0) AS BIGINT) AS distinct_shops, h.top_shop,
       CAST(h.top_n AS DOUBLE) / p.accepted_count AS top_share
FROM per_part p LEFT JOIN hottest h USING (topic_partition)
