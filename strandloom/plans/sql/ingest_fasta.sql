SELECT sample_name, regexp_extract(header_line, '^>(\S*)', 1) AS contig_id,
       try_cast(regexp_extract(header_line, 'len=(\d+)', 1) AS BIGINT) AS header_len,
       try_cast(regexp_extract(header_line, '^>k(\d+)_', 1) AS INTEGER) AS kmer_size,
       length(seq) AS seq_len, seq
FROM contigs
