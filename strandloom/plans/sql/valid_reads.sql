-- Each valid read once, upper-cased and with N for any letter but A, C, G and T.
SELECT DISTINCT sample_name, read_id, mate,
       regexp_replace(upper(seq), '[^ACGT]', 'N', 'g') AS seq, qual, written_at
FROM raw_reads
WHERE length(seq) > 0 AND length(seq) = length(qual)
