-- uses: import_binnings, bin_sizes
WITH partners AS (
    SELECT sample_name, a.bin_id, b.bin_id AS partner_bin_id, sum(a.contig_len)::BIGINT AS shared
    FROM import_binnings a JOIN import_binnings b USING (sample_name, contig_id)
    WHERE a.binner <> b.binner
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY sample_name, a.bin_id ORDER BY shared DESC, b.bin_id) = 1
)
SELECT own.sample_name, own.bin_id, own.bin_size, own.bin_size >= 100000 AS large_enough,
       partner_bin_id, coalesce(shared, 0) AS shared_bases,
       coalesce(shared / (own.bin_size + other.bin_size - shared), 0) AS jaccard
FROM bin_sizes own
LEFT JOIN partners USING (sample_name, bin_id)
LEFT JOIN bin_sizes other ON other.sample_name = own.sample_name AND other.bin_id = partner_bin_id
