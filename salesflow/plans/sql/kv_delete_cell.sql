-- Cells after puts and deletes replayed in write order.
WITH RECURSIVE ops AS (
  SELECT table_name, row_key, family, qualifier, op, value,
         CASE WHEN op = 'put' THEN CASE WHEN version > 0 THEN version ELSE epoch_us(written_at) // 1000 END
              ELSE version END AS v,
         row_number() OVER (PARTITION BY table_name, row_key, family, qualifier
                            ORDER BY written_at, mutation_id) AS step
  FROM cell_mutations WHERE op IN ('put', 'delete')
), replay(table_name, row_key, family, qualifier, step, cells) AS (
  SELECT table_name, row_key, family, qualifier, 0, []::STRUCT(v BIGINT, val VARCHAR)[]
  FROM ops WHERE step = 1
  UNION ALL
  SELECT r.table_name, r.row_key, r.family, r.qualifier, o.step,
         CASE WHEN o.op = 'put'
                THEN list_append(list_filter(r.cells, lambda x: x.v <> o.v), {'v': o.v, 'val': o.value})
              WHEN coalesce(o.v, 0) > 0
                THEN list_filter(r.cells, lambda x: x.v <> o.v)
              WHEN len(r.cells) = 0 THEN r.cells
              ELSE list_filter(r.cells, lambda x: x.v <> list_max(list_transform(r.cells, lambda y: y.v)))
         END
  FROM replay r JOIN ops o
    ON o.table_name = r.table_name AND o.row_key = r.row_key AND o.family = r.family
   AND o.qualifier = r.qualifier AND o.step = r.step + 1
), final AS (
  SELECT table_name, row_key, family, qualifier, arg_max(cells, step) AS cells
  FROM replay GROUP BY ALL
), cells AS (
  SELECT table_name, row_key, family, qualifier,
         list_max(list_transform(cells, lambda x: x.v)) AS version,
         list_filter(cells, lambda x: x.v = list_max(list_transform(cells, lambda y: y.v)))[1].val AS value
  FROM final WHERE len(cells) > 0
)
SELECT table_name, row_key, family, qualifier, version, value FROM cells
