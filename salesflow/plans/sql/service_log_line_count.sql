-- Service log lines numbered over all files.
SELECT file_name, line_no, line, row_number() OVER (ORDER BY file_name, line_no) AS num
FROM service_log_lines
