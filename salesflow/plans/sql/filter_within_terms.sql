-- Tokens inside at least one listed term.
WITH msgs AS (
  SELECT topic_partition, msg_offset, arg_min(value, (batch_id, received_at, value)) AS value
  FROM sentence_msgs WHERE value IS NOT NULL GROUP BY topic_partition, msg_offset
), toks AS (
  SELECT topic_partition, msg_offset, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END AS l FROM msgs
), tokens AS (
  SELECT topic_partition, msg_offset, CAST(generate_subscripts(l, 1) AS INTEGER) AS pos,
         unnest(l) AS token
  FROM toks
), counts AS (
  SELECT token AS word, count(*) AS count FROM tokens GROUP BY token
)
SELECT topic_partition, msg_offset, pos, token FROM tokens
WHERE contains('the cart', token) OR contains('price deal', token) OR contains('order shop', token)
