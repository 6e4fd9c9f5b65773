-- uses: ranked_hits
SELECT * EXCLUDE (db_name, hit_rank, top, is_direct, may_rescue) FROM ranked_hits WHERE hit_rank = 1
