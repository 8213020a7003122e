-- Increments that met or brought no integer, or led outside BIGINT.
WITH RECURSIVE ops AS (
  SELECT table_name, row_key, family, qualifier, op, value, mutation_id, epoch_us(written_at) // 1000 AS ms,
         CASE WHEN version > 0 THEN version END AS v,
         TRY_CAST(CASE WHEN regexp_full_match(value, ' *[+-]?[0-9]+ *') THEN trim(value, ' ') END AS BIGINT) AS delta,
         row_number() OVER (PARTITION BY table_name, row_key, family, qualifier
                            ORDER BY written_at, mutation_id) AS step
  FROM cell_mutations
), replay(table_name, row_key, family, qualifier, step, cells, rejected) AS (
  SELECT table_name, row_key, family, qualifier, 0, []::STRUCT(v BIGINT, val VARCHAR)[], NULL::BIGINT
  FROM ops WHERE step = 1
  UNION ALL
  SELECT table_name, row_key, family, qualifier, step,
         CASE WHEN op = 'put' OR total IS NOT NULL
                THEN list_append(list_filter(cells, lambda x: x.v <> place), {'v': place, 'val': coalesce(CAST(total AS VARCHAR), value)})
              WHEN op = 'delete' THEN list_filter(cells, lambda x: x.v <> coalesce(v, newest))
              ELSE cells END,
         CASE WHEN op = 'increment' AND total IS NULL THEN mutation_id END
  FROM (
    SELECT *, CASE WHEN op = 'put' THEN coalesce(v, ms) ELSE greatest(ms, coalesce(newest, ms)) END AS place,
           CASE WHEN op = 'increment' THEN TRY_CAST(CAST(delta AS HUGEINT) + TRY_CAST(
             CASE WHEN newest IS NULL THEN '0' WHEN regexp_full_match(held, ' *[+-]?[0-9]+ *') THEN trim(held, ' ') END
             AS BIGINT) AS BIGINT) END AS total
    FROM (
      SELECT o.*, r.cells, list_max(list_transform(r.cells, lambda y: y.v)) AS newest,
             list_filter(r.cells, lambda x: x.v = list_max(list_transform(r.cells, lambda y: y.v)))[1].val AS held
      FROM replay r JOIN ops o
        ON o.table_name = r.table_name AND o.row_key = r.row_key AND o.family = r.family
       AND o.qualifier = r.qualifier AND o.step = r.step + 1))
)
SELECT m.mutation_id, m.table_name, m.row_key, m.family, m.qualifier, m.value
FROM replay r JOIN cell_mutations m ON m.mutation_id = r.rejected
