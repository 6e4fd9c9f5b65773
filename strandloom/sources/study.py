"""The input tables of a study."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from strandloom import schemas
from strandloom.functions.sql import quoted_list
from strandloom.sources.stored_index import StoredIndex
from strandloom.sources.text import compute_folder_fingerprint


def filter_by_database(df: DataFrame, *db_names: str) -> DataFrame:
    """Filter reference sequences, alignments or hits to the given databases."""
    return df.filter(f"db_name IN ({quoted_list(db_names)})" if db_names else "false")


@dataclass(frozen=True)
class References:
    """Reference data that samples are compared against. ``ref_seqs`` holds all databases by ``db_name``.

    ``kmer_index`` is the stored index of ``ref_seqs``, if one has been built.
    """

    ref_seqs: DataFrame
    taxonomy: DataFrame
    ontology: DataFrame
    kmer_index: StoredIndex | None = None

    def fingerprint(self) -> list[str]:
        """Return a content checksum for each table, independent of row order."""
        tables = (self.ref_seqs, self.taxonomy, self.ontology)
        return [
            table.selectExpr("string(sum(CAST(xxhash64(*) AS decimal(28))))").first()[0]
            for table in tables
        ]


class _TableDescriptor:
    """Descriptor that reads the Parquet table named after its :class:`Study` attribute."""

    def __init__(self, schema: str):
        self._schema = schema

    def __set_name__(self, owner: type, name: str) -> None:
        self._name = name

    def __get__(self, study: Study, owner: type | None = None) -> DataFrame:
        if study is None:
            return self
        return study.spark.read.schema(self._schema).parquet(
            f"{study.folder}/{self._name}.parquet"
        )


class Study:
    """A folder with one ``<table>.parquet`` per table. Only the tables a job uses need to exist."""

    sample_sheet = _TableDescriptor(schemas.SAMPLE_SHEET)
    raw_reads = _TableDescriptor(schemas.RAW_READS)
    contigs = _TableDescriptor(schemas.CONTIGS)
    alignments = _TableDescriptor(schemas.ALIGNMENTS)
    protein_hits = _TableDescriptor(schemas.PROTEIN_HITS)
    taxon_calls = _TableDescriptor(schemas.TAXON_CALLS)
    bin_lines = _TableDescriptor(schemas.BIN_LINES)
    tool_reports = _TableDescriptor(schemas.TOOL_REPORTS)
    run_logs = _TableDescriptor(schemas.RUN_LOGS)
    ref_seqs = _TableDescriptor(schemas.REF_SEQS)
    ontology = _TableDescriptor(schemas.ONTOLOGY)
    taxonomy = _TableDescriptor(schemas.TAXONOMY)
    control_reads = _TableDescriptor(schemas.CONTROL_READS)
    catalog_proteins = _TableDescriptor(schemas.CATALOG_PROTEINS)
    result_files = _TableDescriptor(schemas.RESULT_FILES)
    genome_catalog = _TableDescriptor(schemas.GENOME_CATALOG)

    def __init__(self, spark: SparkSession, folder: str, index_dir: str | None = None):
        """``index_dir`` is where ``reference_kmer_index`` stored the index of this study's references."""
        self.spark = spark
        self.folder = folder
        self.kmer_index = StoredIndex.at(spark, index_dir) if index_dir else None
        if self.kmer_index and not self.kmer_index.segments:
            raise FileNotFoundError(f"{index_dir} holds no finished index")

    @property
    def references(self) -> References:
        return References(self.ref_seqs, self.taxonomy, self.ontology, self.kmer_index)

    def fingerprint(self) -> dict[str, int]:
        """Return a fingerprint of the paths, sizes and modification times of all table files."""
        table_names = (
            name
            for name, member in vars(Study).items()
            if isinstance(member, _TableDescriptor)
        )
        return compute_folder_fingerprint(
            self.spark, f"{self.folder}/{{{','.join(table_names)}}}.parquet"
        )
