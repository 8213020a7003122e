-- Order feed rows with a body.
SELECT msg_offset, topic_partition, batch_id, attempt, timezone('UTC', received_at) AS received_at,
       timezone('UTC', produced_at) AS produced_at, value
FROM order_msgs WHERE value IS NOT NULL
