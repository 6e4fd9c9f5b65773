WITH kept AS (
    SELECT sample_name, db_name, qname AS read_id, mate, seq, qual
    FROM (SELECT *, unnest([1, 2]) AS mate, unnest([77, 141]) AS bits FROM alignments)
    WHERE db_name IN ('host', 'human') AND flag & bits = bits AND flag & 3584 = 0
    QUALIFY row_number() OVER (
        PARTITION BY sample_name, db_name, qname, mate ORDER BY flag, seq, qual) = 1
)
SELECT *, count(*) OVER (PARTITION BY sample_name, db_name, read_id) = 2 AS has_mate FROM kept
