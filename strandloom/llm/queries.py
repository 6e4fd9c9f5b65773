"""Queries that run each operator with its production settings on a directory of corpus tables.

The tables are ``documents``, ``labels``, ``benchmark``, ``pages``, ``embeddings`` and
``conversations``. Where an operator's output is large, its query returns checksums instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandloom.functions.sql import exprs
from strandloom.llm import chat_template, sharding
from strandloom.llm.best_fit import pack_best_fit
from strandloom.llm.corpus import read_table, store_with_metric
from strandloom.llm.crowds import DIGEST_EXPR, select_representative_digests
from strandloom.llm.decontamination import find_contamination
from strandloom.llm.hard_negatives import mine_hard_negatives
from strandloom.llm.line_dedup import remove_repeated_lines
from strandloom.llm.near_dedup import near_duplicate_groups
from strandloom.llm.packing import pack_by_retrieval
from strandloom.llm.quality import classify_quality
from strandloom.llm.reply_trees import format_reply_trees, turns_to_messages
from strandloom.llm.resampling import HashedNgrams, resample_towards
from strandloom.llm.toxicity import train_toxicity
from strandloom.llm.url_filter import judge_urls
from strandloom.llm.url_rules import Rule
from strandloom.llm.vector_search import top_k_search, is_valid_vector_sql
from strandloom.runtime.limits import apply_join_hint
from strandloom.runtime.scratch import frees_scratch, resolve_output_folder

URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
_HELD_OUT = "coalesce(crc32(CAST(doc_id AS string)) % 5 = 0, false)"


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours of every 100th vector among all others, by fixed-point inner product."""
    vectors = (
        read_table(spark, data_dir, "embeddings")
        .filter(is_valid_vector_sql("embedding"))
        .selectExpr(
            "vec_id", "transform(embedding, x -> floor(1024 * double(x))) AS embedding"
        )
    )
    return top_k_search(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked.

    A page's ``doc_id`` is the leading number in the last segment of its URL path. If that document is
    labelled, the page inherits a label: bad if the document is low quality or toxic.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    doc_id_expr = r"try_cast(regexp_extract(url, r'://[^?#]*/(\d+)[^/?#]*/?([?#]|$)', 1) AS bigint) AS doc_id"
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality = 0 OR toxic = 1 AS bad"
    )
    return judge_urls(
        pages, pages.selectExpr("url", doc_id_expr).join(labels, "doc_id"), URL_RULES
    ).drop("url")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report the removed line numbers."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


@frees_scratch
def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained with 20% of the documents held out.

    Labels provide the positive examples and the toxic class prior, in which duplicates and near-duplicates
    count once. They are never used to supply negative examples.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    training_df = docs.filter(f"NOT {_HELD_OUT}")
    labels = read_table(spark, data_dir, "labels").filter(f"NOT {_HELD_OUT}")
    labelled_df = training_df.join(
        apply_join_hint(*store_with_metric(labels.select("doc_id", "toxic"))), "doc_id"
    )
    labels_by_digest = labelled_df.groupBy(*exprs(DIGEST_EXPR)).agg(
        *exprs("max(toxic) AS toxic")
    )
    representatives = labels_by_digest.join(
        select_representative_digests(labelled_df), "digest", "left_semi"
    )
    (prior,) = representatives.selectExpr(
        "(count_if(toxic = 1) + 1) / (count(toxic) + 10)"
    ).first()
    model = train_toxicity(labelled_df.filter("toxic = 1"), training_df, prior)
    return model.score(docs).selectExpr(
        "doc_id", f"{_HELD_OUT} AS held_out", "score", "int(toxic) AS predicted"
    )


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity, its language's threshold, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    return classify_quality(docs, read_trusted_ids(spark, data_dir)).drop("text_digest")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, then checksum the turns and loss text parsed back from the result."""
    parsed_df = format_reply_trees(turns_to_messages(conversations)).selectExpr(
        "tree_id",
        f"{chat_template.parse_turns('text')} AS turns",
        f"{chat_template.extract_loss_text('text', 'loss_spans')} AS loss",
        "text",
    )
    return parsed_df.selectExpr(
        "tree_id AS conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, t -> t.role || '\n' || t.text || '\n'), ''), 256) AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "bigint(length(text)) AS formatted_chars",
    )


def _tokenizer_path(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack 2,048-token sequences and checksum each piece. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    return pack_by_retrieval(
        docs, _tokenizer_path(tokenizer_dir), END_OF_DOCUMENT, window=2048
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "* EXCEPT (doc_id, start, length)",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence and offset of every document piece after packing."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_dir).drop(
        "ids"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and the number of benchmark items it matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a similarity threshold of 85%."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), threshold=0.85
    ).drop("text_digest")


def shard_assignments(
    spark: SparkSession, data_dir: str, map_dir: str | None = None
) -> DataFrame:
    """Assign documents to 24 shards of roughly equal byte size; ``slot`` is the position within the shard."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    slot_map = sharding.rebalance(
        docs, resolve_output_folder(spark, map_dir), shards=24
    )
    assigned_df = sharding.assign_shards(docs, slot_map).selectExpr(
        "* EXCEPT (text)", "crc32(coalesce(text, '')) AS text_crc32"
    )
    return sharding.add_shard_positions(assigned_df).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "int(NULL) AS grown_shard",
        "virtual_slot",
        f"{slot_map.version} AS map_version",
    )


def training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine 3 hard negatives for each of the top 5 positives of every 50th vector, using fixed-point embeddings."""
    vectors = embeddings.filter(is_valid_vector_sql("embedding")).selectExpr(
        "vec_id",
        "label",
        "transform(embedding, x -> floor(256 * double(x))) AS embedding",
    )
    return mine_hard_negatives(
        vectors, F.col("vec_id") % 50 == 0, 5, 3, band_pct=(50, 95)
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`training_triples` on the ``embeddings`` table."""
    return training_triples(read_table(spark, data_dir, "embeddings"))


def best_fit_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences by best fit, splitting only those longer than a sequence."""
    docs = read_table(spark, data_dir, "documents")
    return pack_best_fit(
        docs, _tokenizer_path(tokenizer_dir), end_id=0, capacity=2048
    ).selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by unigram similarity to the benchmark, and rank those in the 10% sample."""
    docs, target = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    unigrams = HashedNgrams(longest=1, buckets=10_000)
    resampled_df = resample_towards(
        docs, target, percent=10, features=unigrams, min_words=20, seed=2024
    )
    return resampled_df.select("doc_id", "n_features", "weight", "score", "rank")
