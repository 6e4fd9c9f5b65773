-- Each resistance search hit with its rank, and with its gene's first hit as `top`.
SELECT *, row_number() OVER gene AS hit_rank,
       CASE WHEN starts_with(target_id, 'CARD_WT:') THEN 'wild_type'
            WHEN starts_with(target_id, 'CARD:') THEN 'resistance'
            ELSE 'background' END AS kind,
       first({'target_id': target_id, 'pident': pident, 'bitscore': bitscore}) OVER gene AS top,
       starts_with(target_id, 'CARD:') AND hit_rank = 1 AS is_direct,
       starts_with(target_id, 'CARD:') AND NOT contains(target_id, '_snp_')
           AND NOT isnan(pident) AND NOT isnan(bitscore)
           AND NOT regexp_matches(top['target_id'], '^CARD(_WT)?:') AS may_rescue
FROM protein_hits
WHERE db_name = 'arg_protein'
WINDOW gene AS (PARTITION BY sample_name, query_id ORDER BY line_no)
