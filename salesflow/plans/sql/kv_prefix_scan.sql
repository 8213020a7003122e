-- Curve cells whose row key starts with a day prefix.
WITH puts AS (
  SELECT table_name, row_key, family, qualifier, value, mutation_id AS last_mutation_id
  FROM (SELECT *, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier
                                     ORDER BY written_at DESC, mutation_id DESC) AS rk
        FROM cell_mutations WHERE op = 'put') WHERE rk = 1
)
SELECT row_key, family, qualifier, value FROM puts
WHERE table_name = 'xtime_amts' AND starts_with(row_key, '20261105')
