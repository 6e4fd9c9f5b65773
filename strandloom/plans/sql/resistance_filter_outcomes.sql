-- uses: ranked_hits
WITH outcomes AS (
    SELECT sample_name, query_id, window_permille, top.target_id AS first_target,
           bool_or(may_rescue AND pident >= top.pident * (1 - window_permille / 1000)
                   AND bitscore >= top.bitscore * (1 - window_permille / 1000)) AS is_rescued
    FROM (SELECT *, unnest([0, 5, 10, 20, 50]) AS window_permille FROM ranked_hits)
    WHERE hit_rank <= 10
    GROUP BY ALL
)
SELECT sample_name, window_permille, count(*) AS genes,
       count(*) FILTER (starts_with(first_target, 'CARD_WT:')) AS wild_type,
       count(*) FILTER (starts_with(first_target, 'CARD:')) AS direct,
       count(*) FILTER (regexp_matches(first_target, '^CARD:.*_snp_')) AS direct_variants,
       count(*) FILTER (is_rescued) AS rescued, genes - wild_type - direct - rescued AS background
FROM outcomes
GROUP BY sample_name, window_permille
