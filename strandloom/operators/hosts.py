"""Detection of read pairs that come from a human or animal host.

A mate matches a database if two of its k-base windows match one reference sequence on the same
diagonal and strand. Joining every window to all of its occurrences would multiply the reads from
a repeat by the repeat's copy number, so matching runs in two exact steps:

1. Two *adjacent* windows match wherever a k-mer and one flanking base match. An index of the distinct
   k-mers, each with a bitmask of its observed flanking bases, confirms this without positions.
   Nearly every host read is found here. Each index shard has its own Bloom filter, so the false positive
   rate is as low for a mammalian genome as for a plasmid.
2. Only mates with several matching windows, none known to be adjacent, are checked against positions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from strandloom.functions.blobs import Arrays, aggregate_by_keys
from strandloom.functions.lookups import BloomFilteredTable
from strandloom.functions.sql import exprs, quoted_list, string_array
from strandloom.functions.windows import Windows
from strandloom.operators.joins import join_in_blocks
from strandloom.operators.ordering import first_row_per_group
from strandloom.operators.reads import split_mates
from strandloom.operators.reference_index import (
    DNA_K,
    HOST_DATABASES,
    extract_dna_sites,
    load_stored_sites,
)
from strandloom.operators.shards import ShardedIndex, Tables, compute_shard_count
from strandloom.operators.site_index import WindowLookup, build_window_shards
from strandloom.runtime.limits import TASK_BASES, apply_join_hint
from strandloom.runtime.parallel import ensure_parallelism
from strandloom.runtime.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_weight,
)
from strandloom.schemas import CONTIG, PAIR
from strandloom.settings import DEFAULTS
from strandloom.sources.stored_index import StoredIndex, select_index_databases
from strandloom.sources.study import References, Study, filter_by_database

KEPT = "kept"
# Sentinel k-mer value that marks a sequence as a confirmed match.
_SETTLED = -1


def _build_flank_table(windows: Windows) -> Arrays:
    order = np.argsort(windows.kmers)
    kmers = windows.kmers[order]
    flanks = windows.flanks(np.arange(len(order)))[order]
    group_starts = np.flatnonzero(np.diff(kmers, prepend=-1))
    return BloomFilteredTable.arrays_of(
        kmers[group_starts], np.bitwise_or.reduceat(flanks, group_starts)
    )


def build_host_shards(references: DataFrame, shards: int, k: int = DNA_K) -> DataFrame:
    """Build index shards of each host database's distinct k-mers and their flanking bases."""
    return build_window_shards(
        references.selectExpr("db_name", "0L AS target", "seq"),
        k,
        shards,
        1,
        _build_flank_table,
    )


@dataclass(frozen=True)
class _HostMatchLookup(WindowLookup):
    """Emits one row per confirmed (sequence, host) match, or one row per matching window if unconfirmed."""

    hosts: Sequence[str]
    fields = ("host_no", "kmer", "offset", "forward", "windows")

    def find(self, tables: Tables, windows: Windows) -> Iterator[Arrays]:
        for db_name, table in tables:
            for hit_indices, ref_flanks in table.find(windows.kmers, windows.valid):
                (seq_indices, offsets), ones = windows.places(
                    hit_indices
                ), np.ones_like(hit_indices)
                kmers = np.where(
                    windows.flanks(hit_indices) & ref_flanks,
                    _SETTLED,
                    windows.kmers[hit_indices],
                )
                yield seq_indices, ones * self.hosts.index(
                    db_name
                ), kmers, offsets, windows.forward[hit_indices], ones

    def _totals(
        self, seq_indices: np.ndarray, host_indices: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Return, for each row, the sum of ``values`` over its (sequence, host) group."""
        group_ids = seq_indices * len(self.hosts) + host_indices
        return np.bincount(group_ids, values)[group_ids]

    def merge(self, *hit_columns: np.ndarray) -> Arrays:
        seq_indices, host_indices, kmers, offsets, forward, window_counts = hit_columns
        is_confirmed = self._totals(seq_indices, host_indices, kmers == _SETTLED) > 0
        seeds = (
            np.where(is_confirmed, _SETTLED, column)
            for column in (kmers, offsets, forward)
        )
        return aggregate_by_keys([seq_indices, host_indices, *seeds], sum=window_counts)

    def wanted(self, *hit_columns: np.ndarray) -> np.ndarray:
        seq_indices, host_indices, *_, window_counts = hit_columns
        return self._totals(seq_indices, host_indices, window_counts) >= 2


class HostIndex:
    """K-mer index of the reference databases named in ``hosts``. Pass a ``stored`` index to avoid rebuilding it."""

    def __init__(
        self,
        ref_seqs: DataFrame,
        hosts: Sequence[str] = DEFAULTS.hosts,
        k: int = DNA_K,
        stored: StoredIndex | None = None,
    ):
        self.k = k
        self.hosts = hosts
        self._references = filter_by_database(ref_seqs, *hosts)
        is_indexed = k == DNA_K and set(hosts) <= set(HOST_DATABASES)
        self._stored = select_index_databases(stored, *hosts) if is_indexed else None
        if self._stored:
            self._shards = ShardedIndex(self._stored.table("shards"))
        else:
            total_bases = (
                self._references.selectExpr("sum(octet_length(seq))").first()[0] or 0
            )
            num_shards = compute_shard_count(total_bases, TASK_BASES.of(ref_seqs))
            self._shards = ShardedIndex(
                build_host_shards(self._references, num_shards, k), total_bases
            )

    @classmethod
    def of(cls, references: References | Study, hosts: Sequence[str]) -> HostIndex:
        return cls(references.ref_seqs, hosts, stored=references.kmer_index)

    def _on_one_diagonal(
        self, windows: DataFrame, num_windows: int, by: Sequence[str]
    ) -> DataFrame:
        """Return the sequences in which two of these isolated windows match on the same diagonal."""
        sites = (
            load_stored_sites(self._stored)
            if self._stored
            else extract_dna_sites(self._references, self.k)
        )
        hit_sites = sites.join(
            apply_join_hint(windows.select("kmer"), num_windows), "kmer", "left_semi"
        ).selectExpr(
            f"array_position({string_array(self.hosts)}, db_name) - 1 AS host_no",
            "kmer",
            "ref_id",
            "offset AS pos",
            "bigint(forward) AS ref_forward",
        )
        diagonal_expr = "if(forward = ref_forward, pos - offset, pos + offset)"
        return (
            join_in_blocks(windows, materialize(hit_sites), ["host_no", "kmer"])
            .groupBy(*exprs(*by, "ref_id", "forward = ref_forward", diagonal_expr))
            .agg(*exprs("min(offset) < max(offset) AS matched"))
            .filter("matched")
        )

    def matches(self, sequences: DataFrame) -> DataFrame:
        """Return one row per sequence and matching host, replacing ``seq`` with a 0-based ``host_no``.

        ``windows`` counts the sequence's windows that occur in the host. The other columns must uniquely
        identify each sequence.
        """
        by = [*sequences.drop("seq").columns, "host_no"]
        lookup_results = self._shards.look_up(
            sequences, _HostMatchLookup(self.k, tuple(self.hosts))
        )
        hits, num_unconfirmed = materialize_with_count(
            lookup_results, f"count_if(kmer != {_SETTLED})"
        )
        flank_matches = hits.filter(f"kmer = {_SETTLED}").select(*by, "windows")
        if not num_unconfirmed:
            return flank_matches
        unconfirmed_hits = hits.filter(f"kmer != {_SETTLED}")
        diagonal_matches = self._on_one_diagonal(unconfirmed_hits, num_unconfirmed, by)
        return flank_matches.union(
            unconfirmed_hits.groupBy(by).count().join(diagonal_matches, by, "left_semi")
        )


def find_host_pairs(pairs: DataFrame, index: HostIndex) -> DataFrame:
    """Return the read pairs in which either mate matches a host. ``fate`` is the first matching host."""
    mates = split_mates(
        ensure_parallelism(pairs.select(*PAIR, "seq1", "seq2")), ["seq"]
    )
    first_host_expr = f"{string_array(index.hosts)}[int(min(host_no))] AS fate"
    return index.matches(mates).groupBy(*PAIR).agg(*exprs(first_host_expr))


def host_contigs(contigs: DataFrame, index: HostIndex) -> DataFrame:
    """Return contigs that match a host by the same rule as reads. They must not be published with an assembly.

    ``host`` is the host with the most matching windows, with ties broken by host order. ``host_windows``
    counts those windows, and ``pct_host`` is their percentage of all the contig's windows.
    """
    queries = contigs.selectExpr(*CONTIG, "bigint(length(seq)) AS contig_len", "seq")
    return first_row_per_group(
        index.matches(ensure_parallelism(queries)), CONTIG, "windows DESC, host_no"
    ).selectExpr(
        *CONTIG,
        "contig_len",
        f"{string_array(index.hosts)}[int(host_no)] AS host",
        "windows AS host_windows",
        f"100 * windows / (contig_len - {index.k - 1}) AS pct_host",
    )


def deplete_hosts(pairs: DataFrame, index: HostIndex) -> DataFrame:
    """Add a ``fate`` column with each pair's first matching host, or ``kept`` if none match.

    ``pairs`` is scanned twice, so pass a materialized table.
    """
    labelled = pairs.join(
        apply_join_hint(*materialize_with_weight(find_host_pairs(pairs, index))),
        PAIR,
        "left",
    )
    return labelled.selectExpr(*pairs.columns, f"coalesce(fate, '{KEPT}') AS fate")


def host_free(labelled_pairs: DataFrame) -> DataFrame:
    """Return the read pairs that matched no host."""
    return labelled_pairs.filter(f"fate = '{KEPT}'").drop("fate")


def surviving_pairs(
    labelled_pairs: DataFrame, hosts: Sequence[str] = DEFAULTS.hosts
) -> DataFrame:
    """Count each sample's input pairs and the pairs remaining after each host filter."""
    remaining_exprs = (
        f"count_if(fate NOT IN ({quoted_list(hosts[: step + 1])})) AS `after_{host}`"
        for step, host in enumerate(hosts)
    )
    return labelled_pairs.groupBy("sample_name").agg(
        *exprs("count(*) AS pairs", *remaining_exprs)
    )
