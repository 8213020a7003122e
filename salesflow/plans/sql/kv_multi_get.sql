-- Stored word cells per requested key as a map.
WITH puts AS (
  SELECT table_name, row_key, family, qualifier, value, mutation_id AS last_mutation_id
  FROM (SELECT *, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier
                                     ORDER BY written_at DESC, mutation_id DESC) AS rk
        FROM cell_mutations WHERE op = 'put') WHERE rk = 1
), reqs AS (
  SELECT request_id, CASE WHEN args = '' THEN [''] WHEN rtrim(args, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(args, ' '), ' ') END AS l
  FROM poll_requests WHERE function_name = 'words' AND args IS NOT NULL
), rtokens AS (
  SELECT request_id, CAST(generate_subscripts(l, 1) AS INTEGER) AS pos, unnest(l) AS token
  FROM reqs
), maps AS (
  SELECT row_key, map_from_entries(list({'k': family || ':' || qualifier, 'v': value})) AS cells
  FROM puts WHERE table_name = 'word_counts' GROUP BY row_key
)
SELECT r.request_id, r.pos, r.token AS row_key, coalesce(m.cells, MAP {}::MAP(VARCHAR, VARCHAR)) AS cells
FROM rtokens r LEFT JOIN maps m ON m.row_key = r.token
