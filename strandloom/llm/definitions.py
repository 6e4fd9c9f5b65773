"""Unoptimized DuckDB SQL reference implementations of selected queries, used by tests to verify results."""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS v
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.v, c.v)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 10
"""

_LOWER_CASE = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER_CASE}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION_SQL = f"""
WITH docs AS (
    SELECT doc_id, {_ALPHANUMERIC_WORDS} AS w FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, {_ALPHANUMERIC_WORDS} AS w, least(len(w), 13) AS n FROM benchmark
), windows AS (
    SELECT item_id, n, unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) AS run
    FROM items WHERE n > 0
), runs AS (
    SELECT doc_id, unnest(range(1, len(w) - n + 2)) AS start,
        unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) AS run
    FROM docs, (SELECT DISTINCT n FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS hit, list_sort(list_distinct(list(item_id))) AS ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + n)) AS place FROM runs JOIN windows USING (run))
    GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(w[i:i + 4], ' ') FOR i IN generate_series(1, greatest(len(w) - 4, least(len(w), 1)))
    ]) AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_LOWER_CASE}, '[^\x20\x09-\x0D]+') AS w FROM documents)
), held AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS src, b.doc_id AS dst
    FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT doc_id, dst FROM reached JOIN links ON other = src
)
SELECT doc_id, min(len(shingles)) AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id
"""

HARD_NEGATIVES_SQL = """
WITH vectors AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS v
    FROM embeddings
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT a.vec_id AS anchor_id, c.vec_id, a.label = c.label AS alike,
        coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(a.v, c.v)]), 0)::BIGINT AS score
    FROM vectors a JOIN vectors c ON a.vec_id != c.vec_id
    WHERE a.vec_id % 50 = 0
), positives AS (
    SELECT * FROM scored WHERE alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, p.vec_id AS positive_id,
    (row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id))::INT AS rank,
    n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scored n USING (anchor_id)
WHERE NOT n.alike AND 100 * n.score BETWEEN 50 * p.score AND 95 * p.score
QUALIFY rank <= 3
"""

RESAMPLED_DOCUMENTS_SQL = f"""
WITH used AS (
    SELECT doc_id, false AS in_target, unnest({_ALPHANUMERIC_WORDS}) AS word FROM documents
    UNION ALL
    SELECT NULL, true, unnest({_ALPHANUMERIC_WORDS}) FROM benchmark
), spelled AS (
    SELECT word, [get_bit(encode(word)::BIT, xor(i, 7)::INT)::BIGINT FOR i IN range(8 * strlen(word))] AS bits
    FROM (SELECT DISTINCT word FROM used)
), hashed AS (
    SELECT word, xor(4294967295, list_reduce(
        list_prepend(4294967295, bits), lambda crc, b: xor(crc >> 1, (xor(crc, b) & 1) * 3988292384)
    )) % 10000 AS bucket
    FROM spelled
), counts AS (
    SELECT bucket, count_if(NOT in_target)::DOUBLE AS s, count_if(in_target)::DOUBLE AS t
    FROM used JOIN hashed USING (word)
    GROUP BY bucket
), gains AS (
    SELECT bucket,
        floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM counts
), means AS (
    SELECT doc_id, count(*) AS words, floor(sum(gain) / count(*))::BIGINT AS mean
    FROM used JOIN hashed USING (word) JOIN gains USING (bucket)
    WHERE NOT in_target
    GROUP BY doc_id
), scored AS (
    SELECT doc_id, coalesce(words, 0) AS n_features, coalesce(mean, 0) AS weight,
        ('0x' || sha256('2024:' || doc_id)[:8])::BIGINT AS h,
        weight + floor(-1000 * ln(-ln((h::DOUBLE + 0.5) / 4294967296)))::BIGINT AS score
    FROM documents LEFT JOIN means USING (doc_id)
), ordered AS (
    SELECT *, row_number() OVER (PARTITION BY n_features >= 20 ORDER BY score DESC, doc_id) AS place,
        count(*) OVER (PARTITION BY n_features >= 20) AS rivals
    FROM scored
)
SELECT doc_id, n_features, weight, score, if(n_features >= 20 AND place <= rivals // 10, place, NULL) AS rank
FROM ordered
"""
