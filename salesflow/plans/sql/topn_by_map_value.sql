-- First five stored shop rows by their shop_amtSum entry.
WITH puts AS (
  SELECT table_name, row_key, family, qualifier, value, mutation_id AS last_mutation_id
  FROM (SELECT *, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier
                                     ORDER BY written_at DESC, mutation_id DESC) AS rk
        FROM cell_mutations WHERE op = 'put') WHERE rk = 1
), amts AS (
  SELECT row_key, TRY_CAST(value AS BIGINT) AS amt FROM puts
  WHERE table_name = 'shop_totals' AND family = 'info' AND qualifier = 'shop_amtSum'
    AND regexp_full_match(value, '[+-]?[0-9]+')
)
SELECT CAST(row_number() OVER (ORDER BY amt DESC, row_key) AS INTEGER) AS rank, row_key, amt
FROM amts WHERE amt IS NOT NULL ORDER BY amt DESC, row_key LIMIT 5
