"""Deduplicate repeated runs of lines using winnowing (Schleimer, Wilkerson and Aiken 2003).

The minimum line hash in each window is selected as a fingerprint. A window is the shortest removable
run, so both copies of any such run are guaranteed to select the same line. Positions that share a
fingerprint are joined and extended in both directions. There is no pairwise comparison: extended runs
are grouped by hash and matched with the earliest occurrence, so a line that appears in every document
costs no more than any other. Everything runs as Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from strandloom.functions.sql import exprs
from strandloom.llm.corpus import (
    DOC_KEY_EXPR,
    select_keyed_texts,
    store,
    unwrap_rows,
    wrap_rows,
)
from strandloom.llm.groups import GroupTable
from strandloom.runtime.scratch import frees_scratch

# Counting single spaces is several times faster than a regex match and is correct for most lines.
_LINE_WORD_COUNT_EXPR = r"""CASE
    WHEN line = '' THEN 0
    WHEN contains(line, '  ') OR contains(line, '\t') THEN regexp_count(line, '[^ \t]+')
    ELSE octet_length(line) - octet_length(replace(line, ' ')) + 1 END"""


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return each document's non-blank ``lines`` as structs of line number, hash and word count."""
    trimmed_expr = r"transform(split(text, '\n'), line -> btrim(line, ' \t\r'))"
    struct_expr = f"named_struct('number', number, 'hash', xxhash64(line), 'words', {_LINE_WORD_COUNT_EXPR})"
    lines_expr = f"filter(transform({trimmed_expr}, (line, number) -> {struct_expr}), line -> line.words > 0)"
    return select_keyed_texts(docs).selectExpr("doc", f"{lines_expr} AS lines")


def _winnow(hashed_docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Add ``selected``, the indices of each window's minimum hash. Ties go to the rightmost line."""
    argmin_expr = f"""aggregate(
        slice(lines, begin + 1, {min_lines}),
        named_struct('size', 0, 'words', 0, 'hash', {2**63 - 1}L, 'place', 0),
        (seen, line) -> if(seen.words >= {min_words}, seen, named_struct(
            'size', seen.size + 1,
            'words', seen.words + line.words,
            'hash', least(seen.hash, line.hash),
            'place', if(line.hash <= seen.hash, begin + seen.size, seen.place))),
        seen -> if(seen.size = {min_lines} OR seen.words >= {min_words}, seen.place, NULL))"""
    selected_expr = f"array_compact(array_distinct(transform(lines, (opening, begin) -> {argmin_expr})))"
    return hashed_docs.selectExpr("*", f"{selected_expr} AS selected")


def _positions(winnowed_docs: DataFrame, radius: int) -> DataFrame:
    """Return each ``fingerprint`` with its context lines (``around``) and its index in them (``centre``)."""
    centre_expr = f"least(place, {radius})"
    return winnowed_docs.selectExpr(
        "doc", "lines", "explode(selected) AS place"
    ).selectExpr(
        "doc",
        "place",
        "lines[place].hash AS fingerprint",
        f"{centre_expr} AS centre",
        f"slice(lines, place - {centre_expr} + 1, {centre_expr} + {radius + 1}) AS around",
    )


def _expand_candidate_runs(
    positions: DataFrame, max_lines: int, min_lines: int, min_words: int
) -> DataFrame:
    """Return the removable runs of up to ``max_lines`` lines that contain each position.

    Longer matches are covered by a chain of overlapping runs, each with its own fingerprint.
    """
    spans_sql = ", ".join(
        f"named_struct('back', {offset}, 'size', {size})"
        for size in range(1, max_lines + 1)
        for offset in range(size)
    )
    return (
        positions.selectExpr("doc", "centre", "around", f"inline(array({spans_sql}))")
        .filter("back <= centre AND centre - back + size <= size(around)")
        .selectExpr(
            "doc", "size", "slice(around, greatest(centre - back, 0) + 1, size) AS run"
        )
        .filter(
            f"size >= {min_lines} OR aggregate(run, 0L, (sum, line) -> sum + line.words) >= {min_words}"
        )
        .selectExpr(
            "xxhash64(run.hash) AS run_hash",
            "named_struct('doc', doc, 'line', run[0].number) AS begin",
            "run[size - 1].number AS last_line",
        )
    )


def _find_duplicate_lines(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    winnowed_docs = store(_winnow(_hash_lines(docs), min_lines, min_words))
    max_lines = max(min_lines, 2)
    positions = _positions(winnowed_docs, max_lines - 1)
    shared_fingerprints = GroupTable.of(
        positions, "fingerprint", having="group_rows > 1"
    )
    runs = store(
        _expand_candidate_runs(
            shared_fingerprints.join(positions, spread_by="doc, place"),
            max_lines,
            min_lines,
            min_words,
        )
    )
    duplicate_runs = GroupTable.of(
        runs, "run_hash", "min(begin) AS earliest", having="group_rows > 1"
    )
    return store(
        duplicate_runs.join(runs, spread_by="begin")
        .filter("begin != earliest")
        .selectExpr("begin.doc", "explode(sequence(begin.line, last_line)) AS line")
        .groupBy("doc")
        .agg(*exprs("sort_array(collect_set(line)) AS removed"))
    )


@frees_scratch
def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Return every row of ``docs`` with duplicate runs of lines removed from its ``text``.

    A run is removable if it has at least ``min_lines`` lines or ``min_words`` words, so one long
    paragraph qualifies but a single short line does not. The first occurrence by ``doc_id`` and line
    number is kept, including within a document, so every distinct line remains somewhere in the corpus.
    ``removed_lines`` lists the zero-based numbers of the removed lines and overwrites any input column
    of that name.

    Lines are compared by 64-bit hash after trimming spaces, tabs and carriage returns. Blank lines are
    ignored when matching and removed only from inside a run. Null and empty texts are unchanged, and a
    fully duplicated text becomes empty. Null ids sort first, texts that share an id are ordered by
    hash, and identical rows are not treated as duplicates of each other. Each text is loaded whole in
    a single task, regardless of length. Empty input returns an empty result.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("min_lines and min_words must be positive")
    duplicate_lines = _find_duplicate_lines(docs, min_lines, min_words)
    annotated_docs = (
        wrap_rows(docs, DOC_KEY_EXPR)
        .join(duplicate_lines.hint("shuffle_hash"), "doc", "left")
        .selectExpr(
            "*", r"if(removed IS NULL, NULL, split(original.text, '\n')) AS lines"
        )
    )
    retained_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), removed), number -> lines[number])"
    return unwrap_rows(
        annotated_docs,
        {
            "text": rf"if(removed IS NULL, original.text, array_join({retained_lines_expr}, '\n'))",
            "removed_lines": "coalesce(removed, array())",
        },
    )
