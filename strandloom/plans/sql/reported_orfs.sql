-- Each gene of the gene-level resistance reports, with the e-value from its details.
-- uses: report_rows
WITH details AS (
    SELECT parse_dirpath(file_path) AS folder, from_json(
        try_cast(file_text AS JSON), '"MAP(VARCHAR, MAP(VARCHAR, STRUCT(evalue DOUBLE)))"') AS hits
    FROM tool_reports
    WHERE report_kind = 'orf_details'
)
SELECT sample_name, v['ORF_ID'] AS orf_id, v['Cut_Off'] AS cut_off, v['ARO'] AS aro_id,
       v['Best_Hit_ARO'] AS aro_name, try_cast(v['Best_Identities'] AS DOUBLE) AS pct_identity,
       try_cast(v['Percentage Length of Reference Sequence'] AS DOUBLE) AS pct_ref_length,
       try_cast(v['Best_Hit_Bitscore'] AS DOUBLE) AS bitscore, v['Drug Class'] AS classes,
       hits[v['ORF_ID']][v['ID']].evalue AS evalue
FROM report_rows LEFT JOIN details ON folder = parse_dirpath(file_path)
WHERE report_kind = 'orf_args' AND orf_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sample_name, orf_id ORDER BY file_path, line_no) = 1
