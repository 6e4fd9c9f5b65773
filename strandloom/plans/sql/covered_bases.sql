-- One row per record and 0-based reference base that it covers.
WITH parsed AS (
    SELECT sample_name, db_name, rname, flag, pos, nm, row_number() OVER () AS record,
           regexp_extract_all(cigar, '\d+\D') AS steps
    FROM alignments
    WHERE regexp_full_match(cigar, '(\d+[MIDNSHP=X])+')
), operations AS (
    SELECT *, step[-1] AS op, step[:-2]::BIGINT AS n
    FROM (SELECT *, unnest(steps) AS step, generate_subscripts(steps, 1) AS place FROM parsed)
), placed AS (
    SELECT *,
           (pos - 1 + sum(if(op IN ('M', '=', 'X', 'D', 'N'), n, 0))
                      OVER (PARTITION BY record ORDER BY place))::BIGINT AS reached,
           100 * nm <= 3 * sum(if(op IN ('M', '=', 'X', 'I', 'D'), n, 0))
                           OVER (PARTITION BY record) AS is_strict
    FROM operations
)
SELECT sample_name, db_name, rname, flag, is_strict, unnest(range(reached - n, reached)) AS base
FROM placed
WHERE op IN ('M', '=', 'X')
