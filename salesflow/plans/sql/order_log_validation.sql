-- Order log lines accepted or dead-lettered with a reason.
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
)
SELECT file_name, line_no, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'dead' END AS status, reason,
       CASE WHEN reason IS NULL THEN 1 ELSE 3 END AS attempts,
       CASE WHEN len(f) >= 3 AND shaped AND NOT TRY_CAST(t AS DOUBLE) > 100
            THEN CAST(round(TRY_CAST(t AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) END AS amount
FROM r
