-- New and returning buyers per day of the order log, with their revenue.
WITH l AS (
  SELECT file_name, line_no,
         string_split(CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END,
                      chr(9)) AS f
  FROM order_log_lines
), c AS (
  SELECT *, trim(f[2], ' ') AS t,
         regexp_full_match(trim(f[2], ' '), '-?[0-9]+(\.[0-9]+)?') AS shaped
  FROM l
), r AS (
  SELECT *, CASE WHEN len(f) < 3 THEN 'short'
                 WHEN NOT shaped OR TRY_CAST(t AS DOUBLE) > 100 THEN 'amount'
                 WHEN starts_with(f[3], '3') THEN 'date' END AS reason
  FROM c
), o AS (
  SELECT CASE WHEN regexp_full_match(substr(f[3], 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(f[3], 1, 4) <> '0000'
              THEN CAST(try_strptime(substr(f[3], 1, 10), '%Y-%m-%d') AS DATE) END AS day,
         f[5] AS buyer, CAST(round(TRY_CAST(t AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) AS amount
  FROM r WHERE reason IS NULL
), g AS (
  SELECT *, day = min(day) OVER (PARTITION BY buyer) AS is_new FROM o WHERE day IS NOT NULL AND buyer <> ''
)
SELECT day, count(DISTINCT buyer) FILTER (is_new) AS new_buyers, count(DISTINCT buyer) FILTER (NOT is_new) AS returning_buyers,
       CAST(coalesce(sum(amount) FILTER (is_new), 0) AS DECIMAL(28, 2)) AS new_amt,
       CAST(coalesce(sum(amount) FILTER (NOT is_new), 0) AS DECIMAL(28, 2)) AS returning_amt
FROM g GROUP BY day
