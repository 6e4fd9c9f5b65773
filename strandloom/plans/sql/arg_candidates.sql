-- uses: ranked_hits
SELECT * EXCLUDE (db_name, top, is_direct, may_rescue)
FROM ranked_hits
WHERE hit_rank <= 10 AND NOT starts_with(top.target_id, 'CARD_WT:')
QUALIFY bool_or(kind = 'resistance') OVER (PARTITION BY sample_name, query_id)
