WITH bases AS (
    SELECT sample_name, contig_id, unnest(split(upper(seq), '')) AS base,
           unnest(generate_series(1, length(seq))) AS place
    FROM contigs
    WHERE length(seq) >= 1500
), words AS (
    SELECT sample_name, contig_id,
           base || lead(base) OVER w || lead(base, 2) OVER w || lead(base, 3) OVER w AS word
    FROM bases
    WINDOW w AS (PARTITION BY sample_name, contig_id ORDER BY place)
)
SELECT sample_name, contig_id, least(word, reverse(translate(word, 'ACGT', 'TGCA'))) AS tetramer,
       count(*) AS occurrences,
       count(*) / sum(count(*)) OVER (PARTITION BY sample_name, contig_id) AS frequency
FROM words
WHERE regexp_full_match(word, '[ACGT]{4}')
GROUP BY 1, 2, 3
