"""Test reply tree path selection and the chat template round trip. All chat turns are synthetic."""

import random
from hashlib import sha256

from strandloom.llm import chat_template
from strandloom.llm.queries import conversation_digests
from strandloom.llm.reply_trees import format_reply_trees
from tests.llm.support import uses_python_udf, table, with_conflicting_columns
from tests.support.compare import assert_same_rows

MESSAGES_SCHEMA = "tree_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_top_branches_match_full_traversal(spark):
    rng, rows, expected = random.Random(1), [], []
    for tree_id, max_parent_offset in enumerate((1, 2, 6, 1_000)):
        paths, scores = {0: [0]}, [float(rng.randrange(3)) for _ in range(40)]
        for node in range(1, 40):
            paths[node] = [
                *paths[max(node - rng.randint(1, max_parent_offset), 0)],
                node,
            ]
        rows += [
            (tree_id, n, path[-2] if n else None, "user", str(n), scores[n])
            for n, path in paths.items()
        ]
        leaves = paths.keys() - {path[-2] for path in paths.values() if len(path) > 1}
        ranked_leaves = sorted(
            (
                -sum(scores[n] for n in paths[leaf]) / len(paths[leaf]),
                -len(paths[leaf]),
                leaf,
            )
            for leaf in leaves
        )
        for branch, (negated_score, _, leaf) in enumerate(ranked_leaves[:3], 1):
            expected.append(
                (
                    tree_id,
                    branch,
                    leaf,
                    -negated_score,
                    "<s>" + "".join(f"[INST]{n}[/INST]" for n in paths[leaf]),
                    [],
                )
            )
    actual = format_reply_trees(
        with_conflicting_columns(table(spark, rows, MESSAGES_SCHEMA)), branches=3
    )
    assert_same_rows(actual, expected)
    assert not uses_python_udf(actual)


def test_handles_cycles_orphans_duplicates_and_nulls(spark):
    rows = [
        (1, 1, None, "system", "be brief", None),
        (1, 2, 1, "user", None, float("nan")),
        (1, 3, 2, "assistant", "worse", 1.0),
        (1, 3, 2, "assistant", "é</s>", 3.0),
        (2, 5, 99, None, "orphan", 0.0),
        (3, 1, 2, "user", "loop", 0.0),
        (3, 2, 1, "user", "loop", 0.0),
        (3, 3, 2, "user", "under the loop", 0.0),
        (4, 1, 1, "user", "its own parent", 0.0),
        (None, 1, None, "user", "no tree", 0.0),
        (5, None, None, "user", "no id", 0.0),
    ]
    expected = [
        (1, 1, 3, 1.0, "<s>[SYS]be brief[/SYS][INST][/INST]é&#60;/s></s>", [(35, 9)]),
        (2, 1, 5, 0.0, "<s>[ROLE][TEXT]orphan[/ROLE]", []),
    ]
    assert_same_rows(
        format_reply_trees(table(spark, rows, MESSAGES_SCHEMA), branches=2), expected
    )
    assert format_reply_trees(table(spark, [], MESSAGES_SCHEMA)).collect() == []


def test_chat_template_round_trips_arbitrary_turns(spark):
    rng = random.Random(2)
    fragments = [
        *chat_template.CONTROL_STRINGS,
        "&",
        "#",
        "&#60;",
        "&#38;",
        "[",
        "/",
        "<",
        "\n",
        " ",
        "😀",
        "\ufeff",
        "a",
    ]
    roles = ["system", "user", "assistant", "assistant", "tool", "[TEXT]", None]
    rows = [
        (
            conv_id,
            turn,
            rng.choice(roles),
            rng.choice([None, "".join(rng.choices(fragments, k=rng.randrange(9)))]),
        )
        for conv_id in range(200)
        for turn in range(rng.randint(1, 7))
    ]
    rows += [(200, turn, "assistant", "long é " * 300) for turn in range(30)]
    rows += [
        (201, 0, "assistant", "b"),
        (201, 0, "user", "a"),
        (201, 0, "user", "a"),
        (201, None, "user", "last"),
    ]
    expected = []
    for conv_id in range(202):
        turns = [
            (role or "", text or "")
            for row_conv_id, _, role, text in rows
            if row_conv_id == conv_id
        ]
        transcript = "".join(f"{r}\n{t}\n" for r, t in turns)
        loss_text = "".join(t for r, t in turns if r == "assistant")
        turns_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        expected.append(
            (conv_id, len(turns), turns_digest, len(loss_text), loss_digest)
        )
    actual = conversation_digests(
        with_conflicting_columns(table(spark, rows[::-1], TURNS_SCHEMA))
    )
    assert_same_rows(actual.drop("formatted_chars"), expected)
