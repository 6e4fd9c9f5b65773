-- uses: result_rows
WITH genes AS (
    SELECT sample_name, line_no, file_path, v['ARO Accession'] AS aro_id, v['ARO Term'] AS aro_name,
           try_cast(regexp_extract(v['All Mapped Reads'], '^(-?\d+)(\.0*)?$', 1) AS BIGINT) AS mapped_reads,
           try_cast(v['Average Percent Coverage'] AS DOUBLE) AS pct_covered,
           try_cast(v['Average Length Coverage (bp)'] AS DOUBLE) AS covered_bases,
           v['Reference Length'] AS ref_length,
           try_cast(v['Average MAPQ (Completely Mapped Reads)'] AS DOUBLE) AS mean_mapq,
           v['Resistomes & Variants: Observed Pathogen(s)'] AS pathogens,
           v['AMR Gene Family'] AS gene_family, v['Drug Class'] AS classes,
           v['Resistance Mechanism'] AS mechanism
    FROM result_rows
    WHERE report_kind = 'gene_mapping' AND pct_covered > 15 AND NOT isnan(pct_covered)
)
SELECT sample_name,
       row_number() OVER (
           PARTITION BY sample_name ORDER BY pct_covered DESC, mapped_reads DESC, file_path, line_no
       ) AS report_rank,
       * EXCLUDE (sample_name, line_no)
FROM genes
