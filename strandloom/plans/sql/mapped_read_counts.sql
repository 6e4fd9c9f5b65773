SELECT sample_name, db_name, count(*) AS records, count(*) FILTER (flag & 4 = 0) AS mapped_records,
       count(*) FILTER (flag & 2304 = 0) AS primary_records,
       count(*) FILTER (flag & 2308 = 0) AS primary_mapped,
       round(10000 * primary_mapped / nullif(primary_records, 0)) / 100 AS pct_mapped
FROM alignments
GROUP BY sample_name, db_name
