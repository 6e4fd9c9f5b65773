-- uses: kept_reads, read_mapping_quality
WITH turned AS (
    SELECT sample_name, target_id AS ref_id, pos AS leftmost, unnest(range(length(seq))) AS step,
           if(strand = '+', seq, reverse(translate(seq, 'ACGT', 'TGCA'))) AS bases,
           if(strand = '+', qual, reverse(qual)) AS qualities
    FROM read_mapping_quality JOIN kept_reads USING (sample_name, read_id, mate)
    WHERE db_name = 'arg_dna'
), seen AS (
    SELECT sample_name, ref_id, leftmost + step AS pos, bases[step + 1] AS alt_base, count(*) AS alt_reads
    FROM turned
    WHERE alt_base != 'N' AND unicode(qualities[step + 1]) >= 53
    GROUP BY ALL
), piled AS (
    SELECT *, (sum(alt_reads) OVER (PARTITION BY sample_name, ref_id, pos))::BIGINT AS depth FROM seen
), code AS (
    -- The standard genetic code, for the codons TTT, TTC, TTA, TTG, TCT ... GGG.
    SELECT 'TCAG'[n // 16 + 1] || 'TCAG'[n // 4 % 4 + 1] || 'TCAG'[n % 4 + 1] AS codon,
           'FFLLSSSSYY**CC*WLLLLPPPPHHQQRRRRIIIMTTTTNNKKSSRRVVVVAAAADDEEGGGG'[n + 1] AS residue
    FROM range(64) AS numbers(n)
), alleles AS (
    SELECT ref_id, aro_id, upper(seq) AS bases,
           [upper(seq[3 * n + 1:3 * n + 3]) FOR n IN range(length(seq) // 3)] AS codons
    FROM ref_seqs
    WHERE db_name = 'arg_dna'
), changes AS (
    SELECT piled.*, aro_id, codons, bases[pos] AS ref_base, (pos - 1) % 3 AS phase,
           coalesce(list_position([c IN ('TAA', 'TAG', 'TGA') FOR c IN codons], true), len(codons)) AS last_codon
    FROM piled JOIN alleles USING (ref_id)
    WHERE alt_reads >= 3 AND 10 * alt_reads >= depth AND pos >= 1
), numbered AS (
    SELECT *, if((pos + 2) // 3 <= last_codon, (pos + 2) // 3, NULL)::INTEGER AS codon_no,
           codons[codon_no] AS ref_codon
    FROM changes
    WHERE ref_base IN ('A', 'C', 'G', 'T') AND ref_base != alt_base
)
SELECT sample_name, ref_id, pos, alt_base, ref_base, depth, alt_reads, alt_reads / depth AS alt_share, codon_no,
       if(codon_no IS NULL, NULL, coalesce(known.residue, 'X')) AS ref_residue,
       if(codon_no IS NULL, NULL, coalesce(changed.residue, 'X')) AS alt_residue,
       CASE WHEN codon_no IS NULL THEN 'noncoding'
            WHEN ref_residue = alt_residue THEN 'silent'
            WHEN alt_residue = '*' THEN 'stop_gained'
            WHEN ref_residue = '*' THEN 'stop_lost'
            ELSE 'missense' END AS effect,
       aro_id, aro_name
FROM numbered
LEFT JOIN code known ON known.codon = ref_codon
LEFT JOIN code changed ON changed.codon = left(ref_codon, phase) || alt_base || substr(ref_codon, phase + 2)
LEFT JOIN ontology USING (aro_id)
