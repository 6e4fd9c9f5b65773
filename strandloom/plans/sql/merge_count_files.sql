-- uses: result_rows, contig_taxa
WITH firsts AS (
    SELECT sample_name, v['contig'] AS contig_id, replace(report_kind, '_counts', '') AS feature_kind, titles,
           [try_cast(regexp_extract(f, '^(-?\d+)(\.0*)?$', 1) AS BIGINT) FOR f IN fields] AS cells
    FROM result_rows
    WHERE report_kind IN ('class_counts', 'gene_counts') AND contig_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sample_name, report_kind, contig_id ORDER BY file_path, line_no) = 1
)
FROM (
    SELECT sample_name, contig_id, feature_kind, unnest(titles) AS feature, contig_len, taxon_level,
           classification, coalesce(cells[list_position(titles, '#ARGs')], 0) AS args,
           unnest(cells) AS feature_args
    FROM firsts JOIN contig_taxa USING (sample_name, contig_id)
)
WHERE feature NOT IN ('contig', '#ARGs') AND feature_args <> 0
