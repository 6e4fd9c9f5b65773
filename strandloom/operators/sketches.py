"""Estimates from bottom-k sketches, which keep the smallest hashes of a k-mer set (Ondov et al. 2016).

A sketch has a fixed size regardless of the set's cardinality, and does not depend on the order or
partitioning of the input. Results are exact for a set that fits in its sketch.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from strandloom.functions.kmers import (
    dna_kmer_extractor,
    explode_kmers,
    sorted_distinct,
    tile_sequences,
)
from strandloom.functions.letters import SequenceBuffer, as_lists, slice_batch
from strandloom.functions.sql import double_literal, exprs
from strandloom.operators.kmer_lookup import KmerIndex
from strandloom.operators.ordering import build_sample_pairs
from strandloom.runtime.parallel import ensure_parallelism
from strandloom.runtime.scratch import materialize

# Partial sketches are first merged in groups of this many partitions, so no task receives all of them.
_FAN_IN = 512
_HASH_SPACE_SIZE = 2**63
_SKETCH_SCHEMA = "name string, windows bigint, hashes array<bigint>"


class _BottomKSketch:
    """An accumulator of the ``size`` smallest distinct values seen so far."""

    def __init__(self, size: int):
        self._size = size
        self._parts: list[np.ndarray] = []
        self._held = 0
        self._bound = _HASH_SPACE_SIZE - 1

    def add(self, values: np.ndarray) -> None:
        self._parts.append(values[values <= self._bound])
        self._held += len(self._parts[-1])
        if self._held > 3 * self._size:
            self.values()

    def values(self) -> np.ndarray:
        bottom_k = sorted_distinct(np.concatenate(self._parts))[: self._size].copy()
        self._parts, self._held = [bottom_k], len(bottom_k)
        if len(bottom_k) == self._size:
            self._bound = bottom_k[-1]
        return bottom_k


def _build_sketch_row(
    name: str, kmer_count: int, sketch: _BottomKSketch
) -> pa.RecordBatch:
    hashes = as_lists(sketch.values()[None, :])
    return pa.record_batch({"name": [name], "windows": [kmer_count], "hashes": hashes})


def sketch_kmers(sequences: DataFrame, by: str, k: int, size: int) -> DataFrame:
    """Build one sketch of canonical k-mers per value of ``by``, omitting groups with no k-mers.

    ``windows`` is the exact k-mer count, ``hashes`` is the sketch, ``sampled`` is the fraction of the
    hash space it covers, and ``distinct_kmers`` is the estimated cardinality.
    """

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketches: dict[str, _BottomKSketch] = {}
        kmer_counts: Counter[str] = Counter()
        for batch in batches:
            for chunk in slice_batch(batch.sort_by(by), [by]):
                name = chunk[by][0].as_py()
                _, (hashes,) = dna_kmer_extractor(k, hashed=True)(
                    SequenceBuffer(chunk["seq"]), None
                )
                kmer_counts[name] += len(hashes)
                sketches.setdefault(name, _BottomKSketch(size)).add(hashes)
        return (
            _build_sketch_row(name, count, sketches[name])
            for name, count in (+kmer_counts).items()
        )

    def merge_sketches(partials: pa.Table) -> pa.Table:
        sketch = _BottomKSketch(size)
        sketch.add(pc.list_flatten(partials["hashes"]).to_numpy())
        merged = _build_sketch_row(
            partials["name"][0].as_py(), pc.sum(partials["windows"]).as_py(), sketch
        )
        return pa.Table.from_batches([merged])

    is_full = f"size(hashes) = {size}"
    return (
        ensure_parallelism(
            tile_sequences(sequences.select(by, "seq"), k).drop("tile_start")
        )
        .mapInArrow(sketch_partition, _SKETCH_SCHEMA)
        .selectExpr("*", f"spark_partition_id() DIV {_FAN_IN} AS tasks")
        .groupBy("name", "tasks")
        .applyInArrow(merge_sketches, _SKETCH_SCHEMA)
        .groupBy("name")
        .applyInArrow(merge_sketches, _SKETCH_SCHEMA)
        .selectExpr(
            f"name AS {by}",
            "windows",
            "hashes",
            f"if({is_full}, element_at(hashes, -1) / {double_literal(_HASH_SPACE_SIZE)}, 1D) AS sampled",
            f"if({is_full}, {size - 1} / sampled, size(hashes)) AS distinct_kmers",
        )
    )


def estimate_distinct_kmers(
    reads: DataFrame, k: int = 31, size: int = 16_384
) -> DataFrame:
    """Count total k-mers (exact) and distinct k-mers (relative error about ``1 / sqrt(size)``) per sample."""
    return sketch_kmers(reads, "sample_name", k, size).selectExpr(
        "sample_name",
        "windows AS total_kmers",
        "least(CAST(round(distinct_kmers) AS bigint), windows) AS distinct_kmers",
    )


def sample_similarity(contigs: DataFrame, k: int = 21, size: int = 16_384) -> DataFrame:
    """Estimate the Jaccard index between the k-mer sets of each pair of assemblies.

    Sketches are self-joined on hash, so unrelated samples add no join cost. Shared hashes lie within the
    narrower sketch's range, so dividing their count by its sampled fraction estimates the intersection size.
    """
    sketches = materialize(sketch_kmers(contigs, "sample_name", k, size))
    hashes_a, hashes_b = (
        sketches.selectExpr(f"sample_name AS sample_{side}", "explode(hashes) AS hash")
        for side in "ab"
    )
    shared_counts = (
        hashes_a.join(hashes_b.hint("merge"), "hash")
        .filter("sample_a < sample_b")
        .groupBy("sample_a", "sample_b")
        .agg(*exprs("count(*) AS hashes"))
    )
    intersection_expr = "coalesce(hashes, 0) / least(sampled_a, sampled_b)"
    return (
        build_sample_pairs(sketches.select("sample_name", "sampled", "distinct_kmers"))
        .join(shared_counts, ["sample_a", "sample_b"], "left")
        .selectExpr(
            "*",
            f"least({intersection_expr}, distinct_kmers_a, distinct_kmers_b) AS common",
        )
        .selectExpr(
            "sample_a",
            "sample_b",
            "least(common / (distinct_kmers_a + distinct_kmers_b - common), 1D) AS jaccard",
        )
    )


def screen_genomes(
    contigs: DataFrame,
    genomes: DataFrame,
    min_containment: float = 0.2,
    k: int = 21,
    size: int = 4_096,
) -> DataFrame:
    """Find reference genomes with at least ``min_containment`` of their k-mers in a sample's contigs.

    Only the genomes are sketched; every k-mer of the contigs is looked up. The standard error is
    at most ``0.5 / sqrt(size)``.
    """
    sketch_index = KmerIndex(
        sketch_kmers(genomes, "ref_id", k, size).selectExpr(
            "ref_id", "size(hashes) AS probes", "explode(hashes) AS kmer"
        )
    )
    sequences = ensure_parallelism(contigs.select("sample_name", "seq"))
    return (
        sketch_index.join(
            explode_kmers(
                sequences, dna_kmer_extractor(k, hashed=True), sketch_index.sieve
            )
        )
        .groupBy("sample_name", "ref_id", "probes")
        .agg(*exprs("count(DISTINCT kmer) / probes AS containment"))
        .filter(f"containment >= {double_literal(min_containment)}")
        .join(genomes.groupBy("ref_id").agg(*exprs("min(taxid) AS taxid")), "ref_id")
        .select("sample_name", "ref_id", "taxid", "containment")
    )
