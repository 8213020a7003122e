-- Day text and date of each order log line.
WITH l AS (
  SELECT file_name, line_no,
         string_split(CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END,
                      chr(9)) AS f
  FROM order_log_lines
), d AS (
  SELECT file_name, line_no, substr(f[3], 1, 10) AS day_text FROM l WHERE len(f) >= 3
)
SELECT file_name, line_no, day_text,
       CASE WHEN regexp_full_match(day_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(day_text, 1, 4) <> '0000'
            THEN CAST(try_strptime(day_text, '%Y-%m-%d') AS DATE) END AS day
FROM d
