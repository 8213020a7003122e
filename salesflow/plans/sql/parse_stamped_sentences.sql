-- Stamp, stamp time and sentence of each message.
WITH s AS (
  SELECT topic_partition, msg_offset, value, strpos(value, ' ') AS sp FROM sentence_msgs WHERE value IS NOT NULL
), p AS (
  SELECT topic_partition, msg_offset,
         CASE WHEN sp > 0 THEN substr(value, 1, sp - 1) ELSE value END AS stamp,
         CASE WHEN sp > 0 THEN substr(value, sp + 1) END AS sentence
  FROM s
)
SELECT topic_partition, msg_offset, stamp,
       CASE WHEN regexp_full_match(stamp, '[0-9]{4}\.[0-9]{2}\.[0-9]{2}_[0-9]{2}:[0-9]{2}:[0-9]{2}\.000000[0-9]{3}')
            THEN try_strptime(substr(stamp, 1, 19), '%Y.%m.%d_%H:%M:%S')
                 + to_milliseconds(CAST(substr(stamp, 27, 3) AS INTEGER)) END AS stamp_ts,
       sentence
FROM p
