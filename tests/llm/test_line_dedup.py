"""Test winnowing-based line deduplication against a brute-force search over line runs of every length."""

import random

import pytest

from strandloom.llm import queries
from strandloom.llm.line_dedup import remove_repeated_lines
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_corpus,
    make_edge_case_rows,
    random_text,
    uses_python_udf,
)
from tests.support.compare import assert_same_rows


def brute_force_line_dedup(rows, min_lines, min_words):
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        non_blank = [
            (line_no, line.strip(" \t\r"))
            for line_no, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        for start, (first, _) in enumerate(non_blank):
            run_hash, word_count = None, 0
            for line_count, (last, line) in enumerate(non_blank[start:], 1):
                run_hash = hash((run_hash, line))
                word_count = word_count + len(line.split())
                if run_hash in seen and (
                    line_count >= min_lines or word_count >= min_words
                ):
                    removed.update(range(first, last + 1))
                seen.add(run_hash)
        yield doc_id, "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        ), sorted(removed)


@pytest.mark.parametrize(("min_lines", "min_words"), [(3, 50), (5, 12), (1, 50)])
def test_removes_all_duplicate_runs_with_skewed_fingerprints(
    spark, min_lines, min_words
):
    rng = random.Random(min_lines)
    line_pool = [
        random_text(rng, count) for count in (1, 1, 2, 3, 4, 6, 11, 30, 60)
    ] + ["", " \t", "a  b\tc"]
    rows = []
    for doc_id in range(120):
        lines = (
            rng.choice(line_pool) if rng.random() < 0.85 else random_text(rng, 9)
            for _ in range(rng.randint(1, 14))
        )
        rows.append(
            (
                doc_id,
                "\n".join(line + rng.choice(["", "", "\r", " "]) for line in lines),
            )
        )
    actual = remove_repeated_lines(make_corpus(spark, rows[::-1]), min_lines, min_words)
    assert_same_rows(
        actual.select("doc_id", "text", "removed_lines"),
        brute_force_line_dedup(rows, min_lines, min_words),
    )
    assert not uses_python_udf(actual)


def test_edge_cases_and_run_boundaries(spark):
    fifty_words = " ".join(map(str, range(50)))
    long_text = "\n".join(f"line {n}" for n in range(20_000))
    too_short = f"z\n{fifty_words[2:]}\nw\na\nb"
    cases = [
        (1, f"a\nb\nc\n{fifty_words}\n{fifty_words[2:]}", None, []),
        (
            2,
            f"x\na\n\nb\nc\n\ny\n{fifty_words}\n{too_short}",
            f"x\n\ny\n{too_short}",
            [1, 2, 3, 4, 7],
        ),
        (3, "a\nb\nc", "", [0, 1, 2]),
        (4, "m\n" * 5, "m\n", [1, 2, 3, 4]),
        (5, long_text, None, []),
        (6, f"{long_text}\nend", "end", list(range(20_000))),
        *((doc_id, text, None, []) for doc_id, text in make_edge_case_rows(10)),
    ]
    actual = remove_repeated_lines(make_corpus(spark, [case[:2] for case in cases]))
    passthrough = ["kept"] * len(CONFLICTING_COLUMNS)
    assert_same_rows(
        actual,
        [
            (n, text if deduped is None else deduped, *passthrough, removed)
            for n, text, deduped, removed in cases
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_corpus(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(
        queries.deduplicated_lines(spark, data_dir), brute_force_line_dedup(rows, 3, 50)
    )
