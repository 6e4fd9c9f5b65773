-- One row per line of a run log.
SELECT sample_name, log_kind, unnest(split(file_text, chr(10))) AS line,
       generate_subscripts(split(file_text, chr(10)), 1) AS line_no
FROM run_logs
