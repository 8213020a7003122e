-- Delivery audit of the message feeds per topic partition.
WITH rows AS (
  SELECT 'order_msgs' AS feed, topic_partition, msg_offset, value FROM order_msgs
  UNION ALL SELECT 'sales_msgs', topic_partition, msg_offset, value FROM sales_msgs
  UNION ALL SELECT 'sentence_msgs', topic_partition, msg_offset, value FROM sentence_msgs
), messages AS (
  SELECT feed, topic_partition, msg_offset, count(*) AS n,
         count(DISTINCT value) + CASE WHEN count(value) < count(*) THEN 1 ELSE 0 END AS texts
  FROM rows GROUP BY ALL
)
SELECT feed, topic_partition, CAST(sum(n) AS BIGINT) AS row_count, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset, count(*) AS messages,
       max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing,
       count(*) FILTER (n > 1) AS repeated, count(*) FILTER (texts > 1) AS conflicting
FROM messages GROUP BY ALL
