-- The depth of every covered contig base, from all records and from near-identical ones.
-- uses: covered_bases
SELECT sample_name, rname AS contig_id, base, count(*) AS depth, count(*) FILTER (is_strict) AS strict
FROM covered_bases
WHERE db_name = 'assembly' AND flag & 260 = 0
GROUP BY ALL
