-- Cells at their highest effective version.
WITH v AS (
  SELECT *, CASE WHEN version > 0 THEN version ELSE epoch_us(written_at) // 1000 END AS ev
  FROM cell_mutations WHERE op = 'put'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier
                               ORDER BY ev DESC, written_at DESC, mutation_id DESC) AS rk
  FROM v
)
SELECT table_name, row_key, family, qualifier, ev AS version, value FROM ranked WHERE rk = 1
