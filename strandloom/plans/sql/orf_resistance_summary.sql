-- uses: reported_orfs
SELECT sample_name, orf_id,
       row_number() OVER (
           PARTITION BY sample_name ORDER BY cut_off, pct_identity DESC, pct_ref_length DESC, orf_id
       ) AS report_rank,
       * EXCLUDE (sample_name, orf_id)
FROM reported_orfs
WHERE pct_ref_length > 15
