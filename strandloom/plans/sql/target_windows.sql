-- uses: target_tiles
SELECT db_name, owner, target_id, target_len, start + step AS site, substr(tile, step + 1, 21) AS kmer
FROM (
    SELECT *, unnest(range(least(length(tile), 1000))) AS step
    FROM target_tiles
    WHERE db_name IN ('assembly', 'arg_dna', 'host', 'human')
)
WHERE regexp_full_match(kmer, '[ACGT]{21}')
