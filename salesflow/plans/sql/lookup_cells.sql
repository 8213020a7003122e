-- Token occurrences with their stored info:count cell.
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
), puts AS (
  SELECT table_name, row_key, family, qualifier, value, mutation_id AS last_mutation_id
  FROM (SELECT *, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier
                                     ORDER BY written_at DESC, mutation_id DESC) AS rk
        FROM cell_mutations WHERE op = 'put') WHERE rk = 1
)
SELECT t.topic_partition, t.msg_offset, t.pos, t.token, p.value
FROM tokens t JOIN puts p ON p.row_key = t.token
WHERE p.table_name = 'word_counts' AND p.family = 'info' AND p.qualifier = 'count'
