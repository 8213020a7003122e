-- Word counters from increments and their total.
WITH inc AS (
  SELECT row_key, TRY_CAST(trim(value, ' ') AS BIGINT) AS d FROM cell_mutations
  WHERE op = 'increment' AND table_name = 'word_counts' AND family = 'info' AND qualifier = 'count'
    AND regexp_full_match(trim(value, ' '), '[+-]?[0-9]+')
), counts AS (
  SELECT row_key, CAST(sum(d) AS BIGINT) AS count FROM inc WHERE d IS NOT NULL GROUP BY row_key
)
SELECT row_key, count, CAST(sum(count) OVER () AS DECIMAL(38, 0)) AS total FROM counts
