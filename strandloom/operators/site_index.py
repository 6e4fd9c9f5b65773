"""DNA indexes sharded by minimizer, and ungapped sequence placement against them."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strandloom.functions.blobs import (
    Arrays,
    aggregate_by_keys,
    concat_columns,
    pack_arrays,
    split_by,
    unpack_arrays,
)
from strandloom.functions.kmers import (
    min_minimizer_length,
    sorted_distinct,
    tile_sequences,
)
from strandloom.functions.letters import SequenceBuffer, dictionary_encode_sorted
from strandloom.functions.lookups import BloomFilteredTable
from strandloom.functions.sql import exprs
from strandloom.functions.windows import (
    PieceWindows,
    SequenceWindows,
    Windows,
    packed_pieces,
    decode_pieces,
    encode_pieces,
)
from strandloom.operators.ordering import number_rows
from strandloom.operators.shards import (
    Lookup,
    ShardedIndex,
    Tables,
    blocks,
    find_in_slices,
    compute_shard_count,
    build_shard_row,
)
from strandloom.runtime.limits import (
    BROADCAST_ROWS,
    TASK_BASES,
    apply_join_hint,
    row_weight_sql,
)
from strandloom.runtime.parallel import ensure_parallelism
from strandloom.runtime.scratch import materialize_with_count
from strandloom.schemas import INDEX_SHARDS

_PIECE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class WindowLookup(Lookup):
    """A lookup of all ``k``-base windows. Windows are shuffled as pieces, at about two bytes per base."""

    k: int

    @abstractmethod
    def find(self, tables: Tables, windows: Windows) -> Iterator[Arrays]:
        """Look up the given windows, yielding partial results."""

    def probe(self, tables: Tables, letters: SequenceBuffer) -> Iterator[Arrays]:
        return self.find(tables, SequenceWindows(letters, self.k))

    def ask(self, block: pa.RecordBatch, shards: int) -> Iterator[tuple[int, Arrays]]:
        *pieces, shard_ids = find_in_slices(
            block, partial(packed_pieces, k=self.k, shards=shards)
        )
        return split_by(shard_ids, pieces)

    def answer(self, tables: Tables, request: Arrays) -> Iterator[Arrays]:
        return self.find(tables, PieceWindows(*request, self.k))


def _cap_duplicates(columns: Arrays, max_copies: int | None) -> Arrays:
    """Filter the columns from :func:`packed_pieces` to at most ``max_copies`` rows per distinct piece."""
    if max_copies is None:
        return columns
    pieces = np.sort(columns[2])
    keep_mask = np.ones(len(columns[2]), bool)
    keep_mask[max_copies:] = pieces[max_copies:] != pieces[:-max_copies]
    if keep_mask.all():
        return columns
    keep_indices = np.sort(np.argsort(columns[2])[keep_mask])
    return [column[keep_indices] for column in columns]


def build_window_shards(
    targets: DataFrame,
    k: int,
    shards: int,
    max_copies: int | None,
    build_table: Callable[[Windows], Arrays],
) -> DataFrame:
    """Apply ``build_table`` per ``db_name`` and shard to the windows of rows with a numeric ``target`` ID.

    If ``max_copies`` is set, excess copies of a repeat are dropped both before the shuffle and as batches
    arrive after it, so a repeat can make up any fraction of the targets.
    """
    block_size = TASK_BASES.of(targets) // 2

    def extract_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, block_size):
            db_names, codes = dictionary_encode_sorted(block["db_name"])
            for code, db_name in enumerate(db_names.to_pylist()):
                tiles = block.filter(codes == code)
                piece_columns = find_in_slices(
                    tiles, partial(packed_pieces, k=k, shards=shards)
                )
                tile_indices, offsets, pieces, shard_ids = _cap_duplicates(
                    piece_columns, max_copies
                )
                target_ids, starts = (
                    tiles[column].to_numpy()[tile_indices]
                    for column in ("target", "tile_start")
                )
                for shard, columns in split_by(
                    shard_ids, [target_ids, starts + offsets, pieces]
                ):
                    data = pack_arrays(columns)
                    yield pa.record_batch(
                        {"db_name": [db_name], "shard": [shard], "data": [data]}
                    )

    def build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = []
        for batch in batches:
            acc = [
                _cap_duplicates(
                    concat_columns(
                        [*acc, *map(unpack_arrays, batch["data"].to_pylist())]
                    ),
                    max_copies,
                )
            ]
        arrays = build_table(PieceWindows(*acc[0], k))
        yield build_shard_row(batch, shards, len(BloomFilteredTable(*arrays)), arrays)

    tiled = ensure_parallelism(
        tile_sequences(targets.select("db_name", "target", "seq"), k)
    )
    pieces = tiled.mapInArrow(
        extract_pieces, "db_name string, shard bigint, data binary"
    ).selectExpr("*", "0L AS part")
    return pieces.groupBy("db_name", "shard").applyInArrow(build_shard, INDEX_SHARDS)


def _iter_batches(columns: Arrays) -> Iterator[Arrays]:
    for start in range(0, len(columns[0]), _PIECE_BATCH_SIZE):
        yield [column[start : start + _PIECE_BATCH_SIZE] for column in columns]


def _encode_sites(windows: Windows, target_ids: np.ndarray) -> Arrays:
    """Return k-mers and their sites, bit-packed as (index into the sorted ``target_ids``, offset, strand)."""
    window_target_ids, offsets = windows.places(np.arange(len(windows.kmers)))
    return (
        windows.kmers,
        target_ids.searchsorted(window_target_ids) << 32
        | offsets << 1
        | windows.forward,
    )


def _drop_frequent_kmers(
    kmers: np.ndarray, sites: np.ndarray, max_occurrences: int | None
) -> Arrays:
    if not max_occurrences:
        return kmers, sites
    sorted_kmers = np.sort(kmers)
    excess_kmers = sorted_kmers[max_occurrences:][
        sorted_kmers[max_occurrences:] == sorted_kmers[:-max_occurrences]
    ]
    if not len(excess_kmers):
        return kmers, sites
    frequent_kmers = np.append(sorted_distinct(excess_kmers), np.iinfo(np.int64).max)
    keep_mask = frequent_kmers[frequent_kmers.searchsorted(kmers)] != kmers
    return kmers[keep_mask], sites[keep_mask]


def _build_site_table(max_occurrences: int | None, windows: Windows) -> Arrays:
    target_ids = sorted_distinct(windows.places(np.arange(len(windows.kmers)))[0])
    return BloomFilteredTable.arrays_of(
        *_drop_frequent_kmers(*_encode_sites(windows, target_ids), max_occurrences),
        target_ids,
    )


def _partition_pieces_by_shard(
    block: pa.RecordBatch, k: int, word: int
) -> Iterator[tuple[int, Arrays]]:
    """Partition each row's pieces over its shard range, ``[first_shard, first_shard + shards)``."""
    first_shards = block["first_shard"].to_numpy()
    shard_counts = block["shards"].to_numpy()
    extract_pieces = partial(
        packed_pieces, k=k, shards=int(shard_counts.max()), word=word
    )
    seq_indices, *pieces, shard_ids = find_in_slices(block, extract_pieces)
    return split_by(
        first_shards[seq_indices] + (shard_ids & shard_counts[seq_indices] - 1),
        [seq_indices, *pieces],
    )


def _pack_target_pieces(
    tiles: DataFrame, k: int, word: int, max_copies: int | None
) -> DataFrame:
    """Encode the pieces of tiles with a numeric ``target`` ID as packed ``data`` for each ``shard``."""
    block_size = TASK_BASES.of(tiles) // 2

    def extract_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, block_size):
            target_ids = block["target"].to_numpy()
            starts = block["tile_start"].to_numpy()
            for shard, piece_columns in _partition_pieces_by_shard(block, k, word):
                tile_indices, offsets, pieces = _cap_duplicates(
                    piece_columns, max_copies
                )
                for batch in _iter_batches(
                    [target_ids[tile_indices], starts[tile_indices] + offsets, pieces]
                ):
                    yield pa.record_batch(
                        {
                            "shard": [shard],
                            "data": [pack_arrays(encode_pieces(*batch, k))],
                        }
                    )

    sorted_tiles = tiles.sortWithinPartitions("first_shard", "target", "tile_start")
    return sorted_tiles.mapInArrow(extract_pieces, "shard bigint, data binary")


@dataclass(frozen=True)
class _SeedVoteLookup(WindowLookup):
    word: int
    min_seeds: int
    max_occurrences: int | None
    fields = ("target", "along", "diagonal", "seeds", "first_seed", "last_seed")
    alike = ("first_shard",)

    def ask(self, block: pa.RecordBatch, shards: int) -> Iterator[tuple[int, Arrays]]:
        for shard, pieces in _partition_pieces_by_shard(block, self.k, self.word):
            yield from (
                (shard, encode_pieces(*batch, self.k))
                for batch in _iter_batches(pieces)
            )

    def load(self, rows: Iterable[dict]) -> Tables:
        buffer, pending_rows, max_copies = (
            [],
            0,
            self.max_occurrences and self.max_occurrences + 1,
        )
        for row in rows:
            buffer.append(decode_pieces(*unpack_arrays(row["data"]), self.k))
            pending_rows += len(buffer[-1][0])
            if pending_rows > len(buffer[0][0]):
                buffer, pending_rows = [
                    _cap_duplicates(concat_columns(buffer), max_copies)
                ], 0
        buffer = concat_columns(buffer)
        target_ids = sorted_distinct(buffer[0])
        sites = concat_columns(
            _encode_sites(PieceWindows(*batch, self.k), target_ids)
            for batch in _iter_batches(buffer)
        )
        sites = _drop_frequent_kmers(*sites, self.max_occurrences)
        return [
            ("", BloomFilteredTable(*BloomFilteredTable.arrays_of(*sites, target_ids)))
        ]

    def answer(self, tables: Tables, request: Arrays) -> Iterator[Arrays]:
        return self.find(tables, PieceWindows(*decode_pieces(*request, self.k), self.k))

    def find(self, tables: Tables, windows: Windows) -> Iterator[Arrays]:
        for _, table in tables:
            for hits, sites in table.find(windows.kmers, windows.valid):
                (seq_indices, offsets), same_strand = (
                    windows.places(hits),
                    windows.forward[hits] == sites & 1,
                )
                diagonals = ((sites & 0xFFFFFFFF) >> 1) + np.where(
                    same_strand, -offsets, offsets
                )
                target_ids = table.context[0][sites >> 32]
                yield seq_indices, target_ids, same_strand, diagonals, np.ones_like(
                    sites
                ), offsets, offsets

    def merge(self, *results: np.ndarray) -> Arrays:
        *placement_keys, seeds, first_seed, last_seed = results
        return aggregate_by_keys(
            placement_keys, sum=seeds, min=first_seed, max=last_seed
        )

    def wanted(self, *results: np.ndarray) -> np.ndarray:
        return results[1 + self.fields.index("seeds")] >= self.min_seeds


@dataclass(frozen=True)
class _TopSeedVoteLookup(_SeedVoteLookup):
    """A seed-vote lookup that keeps only placements with one of a sequence's two highest seed counts."""

    fields = ("target", "along", "diagonal", "seeds")

    def find(self, tables: Tables, windows: Windows) -> Iterator[Arrays]:
        return (votes[:-2] for votes in _SeedVoteLookup.find(self, tables, windows))

    def merge(self, *results: np.ndarray) -> Arrays:
        return aggregate_by_keys(results[:-1], sum=results[-1])

    def wanted(self, *results: np.ndarray) -> np.ndarray:
        seq_indices, *_, seeds = results
        best_seeds, second_best_seeds = np.zeros(
            (2, seq_indices.max(initial=0) + 1), np.int64
        )
        np.maximum.at(best_seeds, seq_indices, seeds)
        np.maximum.at(
            second_best_seeds, seq_indices, seeds * (seeds < best_seeds[seq_indices])
        )
        return seeds >= np.maximum(second_best_seeds[seq_indices], self.min_seeds)


class SiteIndex:
    """An index of ``k``-mer positions in the targets, built per group if ``by`` columns are given.

    K-mers with more than ``max_occurrences`` sites across both strands are excluded. ``targets`` is a
    materialized copy of the input with a ``target`` ID. A small index is built eagerly and broadcast. For
    a large index, only the targets' pieces are shuffled, as they are much smaller than its tables.
    """

    def __init__(
        self,
        targets: DataFrame,
        k: int,
        max_occurrences: int | None = None,
        by: Sequence[str] = (),
    ):
        targets_with_id = targets.selectExpr(
            "*", "monotonically_increasing_id() AS target"
        )
        stats_expr = f"array(sum(octet_length(seq)), {row_weight_sql(targets_with_id.drop('seq', *by))})"
        self.targets, (total_bases, weight) = materialize_with_count(
            targets_with_id, stats_expr
        )
        self._names = apply_join_hint(self.targets.drop("seq", *by), weight or 0)
        self._k = k
        self._max_occurrences = max_occurrences
        self._by = list(by)
        self._groups = None
        task_bases = TASK_BASES.of(targets)
        max_copies = max_occurrences and max_occurrences + 1
        self._shards = compute_shard_count(2 * (total_bases or 0), task_bases)
        self._word = min_minimizer_length(k, self._shards)
        if not by and (total_bases or 0) <= BROADCAST_ROWS.of(targets):
            db_targets = self.targets.selectExpr("'' AS db_name", "target", "seq")
            tables = build_window_shards(
                db_targets,
                k,
                self._shards,
                max_copies,
                partial(_build_site_table, max_occurrences),
            )
            self._index = ShardedIndex(tables, total_bases or 0)
            return
        shards = targets.sparkSession.range(self._shards).toDF("shard")
        num_shards = self._shards
        if by:
            shards, num_shards = self._share_out_shards(task_bases)
        tiles = self._with_shards(
            ensure_parallelism(
                tile_sequences(self.targets.select(*by, "target", "seq"), k)
            )
        )
        self._index = ShardedIndex.unbuilt(
            _pack_target_pieces(tiles, k, self._word, max_copies), shards, num_shards
        )

    def _share_out_shards(self, task_bases: int) -> tuple[DataFrame, int]:
        """Allocate a power-of-two number of shards to each group. Return all shard IDs and their count."""
        exponent_expr = (
            f"int(ceil(log2(greatest(2 * sum(octet_length(seq)) / {task_bases}, 1))))"
        )
        shard_counts = self.targets.groupBy(self._by).agg(
            *exprs(f"shiftleft(1L, {exponent_expr}) AS shards", "0 AS study")
        )
        groups = number_rows(shard_counts, ["study"], self._by, "n").selectExpr(
            *self._by,
            f"least(shards, {self._shards}) AS shards",
            f"(n - 1) * {self._shards} AS first_shard",
        )
        stats_expr = f"array(sum(shards), max(shards), {row_weight_sql(groups)})"
        groups, (num_shards, max_shards, weight) = materialize_with_count(
            groups, stats_expr
        )
        self._groups, self._word = apply_join_hint(
            groups, weight or 0
        ), min_minimizer_length(self._k, max_shards or 1)
        shard_expr = "explode(sequence(first_shard, first_shard + shards - 1)) AS shard"
        return groups.selectExpr(shard_expr), num_shards or 0

    def _with_shards(self, df: DataFrame) -> DataFrame:
        if self._by:
            return df.join(self._groups, self._by)
        return df.selectExpr("*", f"{self._shards}L AS shards", "0L AS first_shard")

    def placements(
        self, sequences: DataFrame, min_seeds: int, only_best: bool = False
    ) -> DataFrame:
        """Replace ``seq`` with one row per ungapped placement that has at least ``min_seeds`` matching windows.

        Each placement has the target's columns, ``strand``, ``seeds`` and the 1-based ``pos`` of the leftmost
        base, which may overhang the target. ``first_seed`` and ``last_seed`` are 0-based offsets into the
        sequence in its input orientation, and ``read_len`` is its length. ``only_best`` omits both offsets
        and drops placements below a sequence's second-highest seed count.
        """
        queries = self._with_shards(
            ensure_parallelism(sequences.selectExpr("*", "length(seq) AS read_len"))
        )
        lookup = (_TopSeedVoteLookup if only_best else _SeedVoteLookup)(
            self._k, self._word, min_seeds, self._max_occurrences
        )
        return (
            self._index.look_up(queries, lookup)
            .join(self._names, "target")
            .selectExpr(
                "* EXCEPT (along, diagonal, shards, first_shard)",
                "if(along = 1, '+', '-') AS strand",
                f"diagonal + 1 - if(along = 1, 0, read_len - {self._k}) AS pos",
            )
        )
