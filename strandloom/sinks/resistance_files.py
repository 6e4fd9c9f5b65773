"""Writers for the resistance analysis: hits, calls, gene reports and wide matrices."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from strandloom.operators.resistance_counts import (
    list_possible_terms,
    list_present_terms,
)
from strandloom.schemas import CONTIG, HIT_FIELDS
from strandloom.sinks.outputs import Outputs
from strandloom.sinks.tables import PER_SAMPLE, write_table, write_wide
from strandloom.sources.results import ARG_CALLS, GENE_MAPPING

# Mappings from column names to output file headers.
_CALL_HEADERS = {name: header for name, (header, _) in ARG_CALLS.items()}
_COUNT_HEADERS = {"contig_id": "contig", "args": "#ARGs"}
_MATRIX_HEADERS = {
    "sample_name": "sampleID",
    "contig_id": "contig",
    "contig_len": "contig_len",
    "taxon_level": "level",
    "classification": "classification",
    "args": "#ARGs",
}
_ORF_HEADERS = {
    "orf_id": "ORF_ID",
    "evalue": "evalue",
    "pct_identity": "Best_Identities",
    "pct_ref_length": "Percentage Length of Reference Sequence",
    "cut_off": "Cut_Off",
    "aro_name": "Best_Hit_ARO",
    "aro_id": "ARO",
    "pass_bitscore": "Pass_Bitscore",
    "bitscore": "Best_Hit_Bitscore",
    "gene_family": "AMR Gene Family",
    "classes": "Drug Class",
    "mechanism": "Resistance Mechanism",
    "antibiotics": "Antibiotic",
}


def write_hits(hits: DataFrame, path: str, gzip: bool = True) -> None:
    """Write headerless 12-column TSV per sample, sorted by query ID and line number."""
    sort_cols = ["query_id", "line_no"]
    write_table(
        hits, path, list(HIT_FIELDS), order=sort_cols, sep="\t", header=False, gzip=gzip
    )


def write_resistance_calls(
    calls: DataFrame, path: str, samples: DataFrame | None = None
) -> None:
    write_table(calls, path, _CALL_HEADERS, samples=samples)


def _get_mapping_headers(mapping: DataFrame) -> dict[str, str]:
    headers = {name: header for name, (header, _) in GENE_MAPPING.items()}
    headers["complete_reads"] = "Completely Mapped Reads"
    return {name: header for name, header in headers.items() if name in mapping.columns}


def write_gene_mapping(
    mapping: DataFrame, path: str, samples: DataFrame | None = None
) -> None:
    write_table(
        mapping,
        path,
        _get_mapping_headers(mapping),
        sep="\t",
        one_file=True,
        samples=samples,
    )


def write_read_resistance(
    ranked: DataFrame, path: str, samples: DataFrame | None = None
) -> None:
    write_table(
        ranked,
        path,
        _get_mapping_headers(ranked),
        order=["report_rank"],
        one_file=True,
        samples=samples,
    )


def write_orf_resistance(ranked: DataFrame, path: str) -> None:
    """Write ranked gene reports per sample, with a leading MAG column if ``bin_id`` is present."""
    mag_header = {"bin_id": "MAG"} if "bin_id" in ranked.columns else {}
    write_table(ranked, path, mag_header | _ORF_HEADERS, order=["report_rank"])


def write_contig_counts(profiles: DataFrame, terms: Sequence[str], path: str) -> None:
    """Write a wide CSV per sample: contig, number of calls, then one column per term."""
    write_wide(profiles, path, _COUNT_HEADERS, terms, PER_SAMPLE, ["contig_id"])


def build_wide_outputs(
    matrix: DataFrame, name: str, get_possible_terms: Callable[[], Sequence[str]]
) -> Outputs:
    """Return two writers for a project matrix: one for all possible terms and one for observed terms only."""

    def make_writer(get_terms: Callable[[], Sequence[str]]) -> Callable[[str], None]:
        return lambda path: write_wide(
            matrix, path, _MATRIX_HEADERS, get_terms(), (), CONTIG
        )

    return {
        f"{name}_matrix_all_possible": make_writer(get_possible_terms),
        f"{name}_matrix_all_present": make_writer(lambda: list_present_terms(matrix)),
    }


def build_matrix_outputs(
    matrix: DataFrame, ontology: DataFrame, term_kind: str
) -> Outputs:
    """Call :func:`build_wide_outputs` with the possible terms taken from the ontology."""
    return build_wide_outputs(
        matrix, term_kind, lambda: list_possible_terms(ontology, term_kind)
    )
