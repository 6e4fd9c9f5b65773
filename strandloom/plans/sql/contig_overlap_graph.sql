WITH oriented AS (
    SELECT sample_name, contig_id, try_cast(regexp_extract(contig_id, '^k(\d+)_', 1) AS INTEGER) AS k,
           unnest(['+', '-']) AS strand,
           unnest([upper(seq), reverse(translate(upper(seq), 'ACGT', 'TGCA'))]) AS bases
    FROM contigs
    WHERE k > 0 AND length(seq) > k
)
SELECT a.sample_name, a.contig_id AS src_contig_id, a.strand AS src_strand,
       b.contig_id AS dst_contig_id, b.strand AS dst_strand, a.k AS overlap_len
FROM oriented a
JOIN oriented b ON a.sample_name = b.sample_name AND right(a.bases, a.k) = left(b.bases, b.k)
WHERE regexp_full_match(right(a.bases, a.k), '[ACGT]+')
