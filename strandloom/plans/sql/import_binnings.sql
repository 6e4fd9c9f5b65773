WITH lines AS (
    SELECT *, trim(line_text, ' ' || chr(9)) AS line, regexp_extract_all(line_text, '\S+') AS fields
    FROM bin_lines
), labelled AS (
    SELECT sample_name, 'metabat_bin_' || file_name[5:] AS bin_id, line AS contig_id, binner
    FROM lines
    WHERE binner = 'metabat' AND regexp_full_match(file_name, 'bin\.\d+')
    UNION
    SELECT sample_name, regexp_replace(fields[-1], '^len=\d+,', 'metacoag_'), fields[1], binner
    FROM lines
    WHERE binner = 'metacoag' AND regexp_full_match(fields[-1], 'len=\d+,.+')
)
SELECT labelled.*, length(seq) AS contig_len FROM labelled JOIN contigs USING (sample_name, contig_id)
