-- Word rows projected to the info family plus meta:word.
WITH puts AS (
  SELECT table_name, row_key, family, qualifier, value, mutation_id AS last_mutation_id
  FROM (SELECT *, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier
                                     ORDER BY written_at DESC, mutation_id DESC) AS rk
        FROM cell_mutations WHERE op = 'put') WHERE rk = 1
)
SELECT row_key, map_from_entries(list({'k': family || ':' || qualifier, 'v': value})) AS cells
FROM puts
WHERE table_name = 'word_counts' AND (family = 'info' OR (family = 'meta' AND qualifier = 'word'))
GROUP BY row_key
