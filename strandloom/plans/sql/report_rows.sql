-- The data lines of tab-separated reports, each as a map from header to value.
WITH lines AS (
    SELECT file_path, sample_name, report_kind, split(all_lines[1], chr(9)) AS titles,
           split(unnest(all_lines), chr(9)) AS fields, generate_subscripts(all_lines, 1) AS line_no
    FROM (SELECT *, split(file_text, chr(10)) AS all_lines FROM tool_reports)
    WHERE report_kind NOT IN ('genome_manifest', 'orf_details')
)
SELECT file_path, sample_name, report_kind, line_no,
       map(titles, [nullif(nullif(fields[i], ''), 'N/A') FOR i IN generate_series(1, len(titles))]) AS v
FROM lines
WHERE line_no > 1
