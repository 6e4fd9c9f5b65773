-- uses: call_resistance_genes
WITH carried AS (
    SELECT *, count(*) OVER (PARTITION BY aro_id) AS own,
           count(DISTINCT (sample_name, contig_id)) OVER () AS total
    FROM (SELECT DISTINCT sample_name, contig_id, aro_id FROM call_resistance_genes)
)
SELECT a.aro_id AS aro_id_a, b.aro_id AS aro_id_b, count(*) AS contigs,
       count(DISTINCT sample_name) AS samples, count(*) * a.total / (a.own * b.own) AS lift
FROM carried a JOIN carried b USING (sample_name, contig_id)
WHERE a.aro_id < b.aro_id
GROUP BY a.aro_id, b.aro_id, a.total, a.own, b.own
