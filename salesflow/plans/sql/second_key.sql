-- Per-second arrival keys, plain and lagged by two seconds.
SELECT topic_partition, msg_offset, attempt,
       strftime(date_trunc('second', timezone('UTC', received_at)), '%Y%m%d-%H:%M:%S') AS x_time,
       strftime(date_trunc('second', timezone('UTC', received_at) - INTERVAL 2000 MILLISECOND),
                '%Y%m%d-%H:%M:%S') AS lagged_key
FROM order_msgs
