-- uses: read_shares
WITH genera AS (
    FROM read_shares WHERE taxon_rank = 'genus'
), grid AS (
    SELECT sample_name, taxid, coalesce(p, 0) AS p
    FROM (SELECT sample_name, unnest((SELECT list(DISTINCT taxid) FROM genera)) AS taxid
          FROM (SELECT DISTINCT sample_name FROM genera))
    LEFT JOIN genera USING (sample_name, taxid)
)
SELECT a.sample_name AS sample_a, b.sample_name AS sample_b,
       count(*) FILTER (a.p > 0 AND b.p > 0) AS shared_genera, sum(abs(a.p - b.p)) / 2 AS bray_curtis
FROM grid a JOIN grid b USING (taxid)
WHERE a.sample_name < b.sample_name
GROUP BY ALL
