-- The non-blank data lines of result files, with their titles and fields, and as a map with nulls.
WITH lines AS (
    SELECT file_path, sample_name, report_kind, unnest(all_lines) AS line,
           generate_subscripts(all_lines, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(file_text, '\r?\n') AS all_lines FROM result_files)
), cut AS (
    SELECT *, CASE WHEN report_kind IN ('arg_calls', 'class_counts', 'gene_counts')
                   THEN [replace(regexp_replace(f, '^"(.*)"$', '\1'), '""', '"')
                         FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
                   ELSE split(line, chr(9)) END AS fields,
           row_number() OVER (PARTITION BY file_path ORDER BY line_no DESC) AS from_end
    FROM lines
    WHERE regexp_matches(line, '\S')
)
SELECT d.* EXCLUDE (line), h.fields AS titles,
       map(h.fields, [if(d.fields[i] IN ('', 'NA', 'N/A'), NULL, d.fields[i])
                      FOR i IN generate_series(1, len(h.fields))]) AS v
FROM cut d JOIN cut h ON h.file_path = d.file_path AND h.line_no = 1
WHERE d.line_no > 1
