-- uses: target_tiles
WITH windows AS (
    SELECT db_name, owner, target_id, target_len, start + step AS site, substr(tile, step + 1, 31) AS kmer,
           reverse(translate(kmer, 'ACGT', 'TGCA')) AS turned
    FROM (
        SELECT *, unnest(range(least(length(tile), 1000))) AS step
        FROM target_tiles
        WHERE db_name IN ('assembly', 'genome')
    )
    WHERE regexp_full_match(kmer, '[ACGT]{31}')
), anchors AS (
    SELECT * FROM windows WHERE db_name = 'genome' QUALIFY count(*) OVER (PARTITION BY least(kmer, turned)) = 1
), spans AS (
    SELECT c.owner AS sample_name, c.target_id AS contig_id, a.target_id AS ref_id, a.target_len AS genome_len,
           c.kmer = a.kmer AS along, if(c.kmer = a.kmer, a.site - c.site, a.site + c.site) AS shift,
           min(c.site) AS contig_start, min(a.site) AS genome_start, max(a.site) - min(a.site) + 31 AS size
    FROM windows c JOIN anchors a ON least(c.kmer, c.turned) = least(a.kmer, a.turned)
    WHERE c.db_name = 'assembly'
    GROUP BY ALL
    HAVING count(*) >= 100
), stretches AS (
    SELECT spans.*, upper(substr(contigs.seq, contig_start + 1, size)) AS own,
           upper(substr(ref_seqs.seq, genome_start + 1, size)) AS known
    FROM spans JOIN contigs USING (sample_name, contig_id) JOIN ref_seqs USING (ref_id)
), bases AS (
    SELECT sample_name, ref_id, unnest(range(genome_start, genome_start + size)) AS site,
           unnest(string_split(if(along, own, reverse(translate(own, 'ACGT', 'TGCA'))), '')) AS seen,
           unnest(string_split(known, '')) AS expected
    FROM stretches
), compared AS (
    SELECT sample_name, ref_id, count(DISTINCT site) AS covered_bases,
           count(*) FILTER (seen != expected OR seen NOT IN ('A', 'C', 'G', 'T')) AS mismatches
    FROM bases
    GROUP BY ALL
), misjoined AS (
    SELECT DISTINCT sample_name, contig_id, true AS is_misjoined
    FROM spans a JOIN spans b USING (sample_name, contig_id)
    WHERE a.ref_id != b.ref_id OR a.along != b.along
       OR abs(a.shift - b.shift) % a.genome_len BETWEEN 1001 AND a.genome_len - 1001
), running AS (
    SELECT *, sum(size) OVER (PARTITION BY sample_name, ref_id ORDER BY size DESC) AS so_far
    FROM spans LEFT JOIN misjoined USING (sample_name, contig_id)
)
SELECT sample_name, ref_id, count(DISTINCT contig_id) AS contigs,
       count(DISTINCT contig_id) FILTER (is_misjoined) AS misjoined_contigs, sum(size)::BIGINT AS aligned_bases,
       mismatches, covered_bases, 100 * covered_bases / genome_len AS pct_covered,
       max(size) FILTER (2 * so_far >= genome_len) AS nga50
FROM running JOIN compared USING (sample_name, ref_id)
GROUP BY sample_name, ref_id, genome_len, mismatches, covered_bases
