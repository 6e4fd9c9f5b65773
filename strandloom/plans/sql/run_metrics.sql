-- uses: log_lines
WITH logs AS (
    SELECT sample_name, log_kind, try_cast(string_agg(line, '' ORDER BY line_no) AS JSON) AS report,
           arg_min(line, line_no) AS first_line,
           arg_min(line, line_no) FILTER (contains(line, 'processed')) AS processed,
           arg_max(line, line_no) FILTER (regexp_matches(line, ' contigs, total .* N50 \d+ bp$')) AS totals
    FROM log_lines
    GROUP BY ALL
), figures AS (
    SELECT sample_name, log_kind, unnest(map_entries(CASE log_kind
        WHEN 'qc_json' THEN MAP {
            'reads_raw': report ->> '$.summary.before_filtering.total_reads',
            'reads_after_qc': report ->> '$.summary.after_filtering.total_reads',
            'bases_after_qc': report ->> '$.summary.after_filtering.total_bases',
            'q30_rate': report ->> '$.summary.after_filtering.q30_rate'}
        WHEN 'assembly' THEN MAP {
            'contigs': regexp_extract(totals, '(\d+) contigs', 1),
            'assembly_size': regexp_extract(totals, 'total (\d+)', 1),
            'longest_contig': regexp_extract(totals, 'max (\d+)', 1),
            'average_contig': regexp_extract(totals, 'avg (\d+)', 1),
            'n50': regexp_extract(totals, 'N50 (\d+)', 1)}
        WHEN 'mapped_count' THEN MAP {'assembled_reads': first_line}
        WHEN 'host_filter' THEN MAP {'reads_after_host': regexp_extract_all(processed, '\S+')[3]}
        WHEN 'human_filter' THEN MAP {'reads_after_human': regexp_extract_all(processed, '\S+')[3]}
        END)) AS figure
    FROM logs
)
SELECT sample_name, figure.key AS metric,
       try_cast(figure.value AS DOUBLE) * if(ends_with(log_kind, '_filter'), 2, 1) AS value
FROM figures
