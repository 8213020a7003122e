-- The sales feed replayed as batches of eight, twice.
WITH numbered AS (
  SELECT value, row_number() OVER (ORDER BY received_at, topic_partition, msg_offset, value NULLS FIRST) AS seq
  FROM sales_msgs
), n AS (SELECT count(*) AS total FROM sales_msgs)
SELECT CAST(c.cycle AS INTEGER) AS cycle, seq,
       CAST(c.cycle * ((n.total + 7) // 8) + (seq - 1) // 8 AS BIGINT) AS replay_batch, value
FROM numbered, n, (SELECT range AS cycle FROM range(0, 2)) c
