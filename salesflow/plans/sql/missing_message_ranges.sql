-- Ranges of offsets between delivered messages that no row carries.
WITH rows AS (
  SELECT DISTINCT 'order_msgs' AS feed, topic_partition, msg_offset FROM order_msgs
  UNION ALL SELECT DISTINCT 'sales_msgs', topic_partition, msg_offset FROM sales_msgs
  UNION ALL SELECT DISTINCT 'sentence_msgs', topic_partition, msg_offset FROM sentence_msgs
), pairs AS (
  SELECT *, lag(msg_offset) OVER (PARTITION BY feed, topic_partition ORDER BY msg_offset) AS before FROM rows
)
SELECT feed, topic_partition, before + 1 AS first_missing, msg_offset - 1 AS last_missing
FROM pairs WHERE msg_offset - before > 1
