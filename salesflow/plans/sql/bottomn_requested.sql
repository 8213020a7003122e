-- Per request, the three requested words with the smallest counts.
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
), reqs AS (
  SELECT request_id, CASE WHEN args = '' THEN [''] WHEN rtrim(args, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(args, ' '), ' ') END AS l
  FROM poll_requests WHERE function_name = 'words' AND args IS NOT NULL
), rtokens AS (
  SELECT request_id, CAST(generate_subscripts(l, 1) AS INTEGER) AS pos, unnest(l) AS token
  FROM reqs
), hits AS (
  SELECT DISTINCT r.request_id, r.token AS word, c.count FROM rtokens r JOIN counts c ON c.word = r.token
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY count, word) AS rank FROM hits
)
SELECT request_id, CAST(rank AS INTEGER) AS rank, word, count FROM ranked WHERE rank <= 3
