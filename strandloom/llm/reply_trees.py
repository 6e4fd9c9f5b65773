"""Convert reply trees into training conversations, entirely in Spark SQL.

Paths are built by pointer jumping with self-joins, so a tree of depth ``d`` takes ``log2(d)`` passes over
ids and scores. No pass loads a whole tree into one task or stores a path as an array. Adaptive query execution
handles a message with very many replies like any other skewed join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from strandloom.functions.sql import exprs
from strandloom.llm import chat_template
from strandloom.llm.corpus import store, store_with_metric
from strandloom.operators.ordering import first_row_per_group, top_n_per_group
from strandloom.runtime.scratch import frees_scratch

_MESSAGE_KEYS = ["tree_id", "message_id"]
_BRANCH_KEYS = ["tree_id", "branch", "leaf_id", "score"]


def turns_to_messages(conversations: DataFrame) -> DataFrame:
    """Convert (``conv_id``, ``turn``, ``role``, ``text``) rows into messages whose parent is the previous turn.

    All rows are kept, including duplicates. Ties on turn are broken by role and text, and null turns sort last.
    """
    row_number_expr = (
        "row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text)"
    )
    numbered_df = conversations.selectExpr(
        "conv_id AS tree_id", f"{row_number_expr} AS message_id", "role", "text"
    )
    return numbered_df.selectExpr(
        "*", "nullif(message_id - 1, 0) AS parent_id", "0D AS score"
    )


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    valid_df = messages.filter(
        "tree_id IS NOT NULL AND message_id IS NOT NULL"
    ).selectExpr(
        *_MESSAGE_KEYS,
        "parent_id",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
        "coalesce(nanvl(double(score), NULL), 0) AS score",
    )
    return first_row_per_group(
        valid_df, _MESSAGE_KEYS, "score DESC, role, text, parent_id"
    )


def _build_jump_tables(
    messages: DataFrame, num_replies: int
) -> tuple[dict[int, DataFrame], DataFrame]:
    """Return jump tables keyed by distance, longest first, and the messages that never reach a root.

    Each table holds the messages with an ``ancestor`` at that distance, and the ``total`` path score below that
    ancestor, so shallow trees drop out early. If a pass removes no rows, only messages in or below cycles remain.
    """
    jump_df = messages.filter("parent_id IS NOT NULL").selectExpr(
        *_MESSAGE_KEYS, "parent_id AS ancestor", "score AS total"
    )
    jump_tables, previous_count = {}, None
    while num_replies not in (0, previous_count):
        jump_tables = {2 ** len(jump_tables): jump_df} | jump_tables
        previous_count = num_replies
        joined_df = jump_df.join(
            jump_df.toDF("tree_id", "ancestor", "further", "more"),
            ["tree_id", "ancestor"],
        )
        jump_df, num_replies = store_with_metric(
            joined_df.selectExpr(
                *_MESSAGE_KEYS, "further AS ancestor", "total + more AS total"
            )
        )
    return jump_tables, jump_df


def _score_leaves(
    leaves: DataFrame, jump_tables: dict[int, DataFrame], messages: DataFrame
) -> DataFrame:
    """Compute the mean ``score`` and number of ``turns`` of each leaf's path by greedily jumping towards the root."""
    paths = leaves.selectExpr(
        *_MESSAGE_KEYS, "message_id AS leaf_id", "0D AS gathered", "0L AS turns"
    )
    for distance, jump_df in jump_tables.items():
        paths = paths.join(jump_df, _MESSAGE_KEYS, "left").selectExpr(
            "tree_id",
            "coalesce(ancestor, message_id) AS message_id",
            "leaf_id",
            "gathered + coalesce(total, 0) AS gathered",
            f"turns + if(ancestor IS NULL, 0, {distance}) AS turns",
        )
    turns_expr = "(turns + int(score IS NOT NULL))"
    return paths.join(
        messages.select(*_MESSAGE_KEYS, "score"), _MESSAGE_KEYS, "left"
    ).selectExpr(
        "tree_id",
        "leaf_id",
        f"(gathered + coalesce(score, 0)) / {turns_expr} AS score",
        f"{turns_expr} AS turns",
    )


def select_best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return the messages on each tree's top-scoring root-to-leaf paths; ``height`` is 0 at the leaf."""
    messages, num_replies = store_with_metric(
        _deduplicate_messages(messages), "count(parent_id)"
    )
    jump_tables, cyclic_df = _build_jump_tables(messages, num_replies)
    excluded_ids = (
        messages.select("tree_id", "parent_id")
        .union(cyclic_df.select(_MESSAGE_KEYS))
        .distinct()
    )
    leaves = _score_leaves(
        messages.join(excluded_ids.toDF(*_MESSAGE_KEYS), _MESSAGE_KEYS, "left_anti"),
        jump_tables,
        messages,
    )
    top_leaves = store(
        top_n_per_group(
            leaves, ["tree_id"], "score DESC, turns DESC, leaf_id", branches, "branch"
        )
    )
    path_nodes = top_leaves.selectExpr(
        *_BRANCH_KEYS, "leaf_id AS message_id", "0L AS height"
    )
    for distance, jump_df in jump_tables.items():
        stack_expr = f"stack(2, message_id, height, ancestor, height + {distance}) AS (message_id, height)"
        path_nodes = (
            path_nodes.join(jump_df, _MESSAGE_KEYS, "left")
            .selectExpr(*_BRANCH_KEYS, stack_expr)
            .filter("message_id IS NOT NULL")
        )
    return path_nodes.join(
        messages.select(*_MESSAGE_KEYS, "role", "text"), _MESSAGE_KEYS
    )


def _format_paths(paths: DataFrame) -> DataFrame:
    turn_parts = paths.selectExpr(
        *_BRANCH_KEYS,
        "height",
        "role",
        f"{chat_template.turn_start('role')} AS head",
        f"{chat_template.escape_text('text')} AS body",
        f"{chat_template.turn_end('role')} AS tail",
    )
    running_length_expr = "sum(length(head || body || tail)) OVER (PARTITION BY tree_id, branch ORDER BY height DESC)"
    start_expr = f"{len(chat_template.BOS_TOKEN)} + {running_length_expr} - length(body) - length(tail)"
    loss_span_expr = f"if(role = '{chat_template.ASSISTANT}', named_struct('start', start, 'length', length(body)), NULL)"
    turns_expr = "sort_array(collect_list(named_struct('height', height, 'turn', head || body || tail)), false)"
    return (
        turn_parts.selectExpr("*", f"{start_expr} AS start")
        .groupBy(*_BRANCH_KEYS)
        .agg(
            *exprs(
                f"'{chat_template.BOS_TOKEN}' || array_join({turns_expr}.turn, '') AS text",
                f"sort_array(collect_list({loss_span_expr})) AS loss_spans",
            )
        )
    )


@frees_scratch
def format_reply_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Format the top ``branches`` root-to-leaf paths of each tree, one conversation per path.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``; other
    columns are ignored. A path's ``score`` is the mean of its message scores; ties go to the longer path,
    then to the smaller leaf id. Returns ``tree_id``, ``branch`` (1-based), ``leaf_id``, ``score``, the
    ``text`` rendered with :mod:`chat_template`, and ``loss_spans``: the 0-based ``start`` and the ``length``
    of each assistant message, in code points.

    A null role or text becomes an empty string, and a null or NaN score becomes 0. A message whose parent is
    null or missing is a root. Rows are deduplicated by tree and message id, keeping the highest score. Messages
    with a null tree or message id, and those in or below a reply cycle, are excluded. Each conversation is a
    single row, held in full by one task regardless of length. Empty input produces empty output.
    """
    if branches < 1:
        raise ValueError("branches must be positive")
    return _format_paths(select_best_paths(messages, branches))
