"""SQL expressions that parse IDs, headers and paths."""

from __future__ import annotations

# ID prefixes for resistance genes and their susceptible wild types in the protein database, and
# the tag for genes that confer resistance through a point mutation.
RESISTANCE_PREFIX = "CARD:"
WILD_TYPE_PREFIX = "CARD_WT:"
VARIANT_TAG = "_snp_"


def record_id(header_line: str) -> str:
    """Extract a FASTA or FASTQ record ID: the text after ``>`` or ``@``, up to the first whitespace."""
    return rf"regexp_extract({header_line}, r'^[>@](\S*)', 1)"


def parse_header_length(header_line: str) -> str:
    """Extract the length from an assembler header field such as ``len=812``, or null if absent."""
    return f"try_cast(regexp_extract({header_line}, 'len=([0-9]+)', 1) AS bigint)"


def parse_contig_overlap(contig_id: str) -> str:
    """Extract the overlap between adjacent contigs in bases, e.g. 141 from ``k141_7``."""
    return f"try_cast(regexp_extract({contig_id}, '^k([0-9]+)_', 1) AS int)"


def parse_contig_id(gene_id: str) -> str:
    """Extract the contig ID: the gene ID up to its last underscore, or the whole ID if it has none."""
    return rf"regexp_replace({gene_id}, r'_[^_]*\z', '')"


def parse_aro_id(target_id: str) -> str:
    """Extract the ontology (ARO) ID from the ID of a resistance protein or one of its variants."""
    return (
        f"substring_index(substring({target_id}, {len(RESISTANCE_PREFIX) + 1}), '_', 1)"
    )


def parent_dir(path: str) -> str:
    """Strip the file name from a path."""
    return rf"regexp_replace({path}, r'[^/]+\z', '')"
