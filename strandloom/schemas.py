"""Schemas and key columns for a study's input tables.

Every sample is sequenced and assembled independently, so read, contig, gene and bin ids repeat across
samples. Each key therefore starts with ``sample_name``.
"""

SAMPLE = ["sample_name"]
PAIR = ["sample_name", "read_id"]
READ = ["sample_name", "read_id", "mate"]
CONTIG = ["sample_name", "contig_id"]
QUERY = ["sample_name", "query_id"]
BIN = ["sample_name", "bin_id"]
REPRESENTATIVE = ["rep_sample_name", "rep_bin_id"]

# Planning runs and matrices takes one small entry per sample, so larger studies are rejected.
MAX_SAMPLES = 1_000_000

RAW_READS = "sample_name string, read_id string, mate int, seq string, qual string, written_at timestamp"
CONTIGS = "sample_name string, contig_id string, header_line string, seq string"
ALIGNMENTS = (
    "sample_name string, db_name string, qname string, flag int, rname string, pos bigint, "
    "mapq int, cigar string, rnext string, pnext bigint, tlen bigint, seq string, qual string, "
    "nm int"
)
PROTEIN_HITS = (
    "sample_name string, db_name string, line_no bigint, query_id string, target_id string, "
    "pident double, aln_length int, mismatches int, gap_opens int, qstart int, qend int, "
    "tstart int, tend int, evalue double, bitscore double"
)
TAXON_CALLS = "sample_name string, seq_kind string, call_status string, seq_id string, taxid bigint"
BIN_LINES = "sample_name string, binner string, file_name string, line_text string"
TOOL_REPORTS = (
    "file_path string, sample_name string, report_kind string, file_text string"
)
RUN_LOGS = "file_path string, sample_name string, log_kind string, file_text string"
SAMPLE_SHEET = "sample_name string, fq1 string, fq2 string"
REF_SEQS = (
    "ref_id string, db_name string, seq string, taxid bigint, aro_id string, marker_set string, "
    "ani_radius double"
)
ONTOLOGY = (
    "aro_id string, aro_name string, classes string, antibiotics string, gene_family string, "
    "mechanism string"
)
TAXONOMY = (
    "taxid bigint, parent_taxid bigint, taxon_rank string, "
    "taxon_names array<struct<name_text: string, name_class: string>>"
)
CONTROL_READS = "pair_id bigint, sample_name string, seq1 string, seq2 string"
CATALOG_PROTEINS = "protein_id bigint, sample_name string, seq string"
RESULT_FILES = TOOL_REPORTS
GENOME_CATALOG = (
    "genome_id bigint, taxid bigint, ani_radius double, "
    "seq_records array<struct<record_id: bigint, seq: string>>"
)

# One row per index shard or shard ``part``. ``shards`` is the shard count; ``entries`` is the count in ``data``.
INDEX_SHARDS = "db_name string, shard bigint, part bigint, shards bigint, entries bigint, data binary"
# Table schemas for the stored reference index.
INDEX_TABLES = {
    "references": "db_name string, ref_id string, letters bigint, checksum string",
    "sites": (
        "db_name string, kmer string, ref_id string, position bigint, strand string, packed bigint, "
        "occurrences bigint, masked boolean"
    ),
    "deltas": "db_name string, packed bigint, earlier bigint, added bigint",
    "shards": INDEX_SHARDS,
    "members": "db_name string, colour bigint, ref_id string, kmers bigint",
    "colours": "db_name string, colour bigint, size bigint, smallest string, fewest_kmers bigint",
}

# The eleven fixed fields of a SAM record, in file order.
SAM_FIELDS = {
    "qname": "string",
    "flag": "int",
    "rname": "string",
    "pos": "bigint",
    "mapq": "int",
    "cigar": "string",
    "rnext": "string",
    "pnext": "bigint",
    "tlen": "bigint",
    "seq": "string",
    "qual": "string",
}

# The twelve fields of a tabular protein search result, in file order.
HIT_FIELDS = {
    "query_id": "string",
    "target_id": "string",
    "pident": "double",
    "aln_length": "int",
    "mismatches": "int",
    "gap_opens": "int",
    "qstart": "int",
    "qend": "int",
    "tstart": "int",
    "tend": "int",
    "evalue": "double",
    "bitscore": "double",
}

# The leading fields of a sequence classifier's output line, in file order.
CALL_FIELDS = {"call_status": "string", "seq_id": "string", "taxid": "bigint"}

# Maps ontology columns to their keys in the ontology's JSON file.
ONTOLOGY_MEMBERS = {
    "aro_name": "ARO_name",
    "classes": "classes",
    "antibiotics": "antibiotics",
    "gene_family": "gene_family",
    "mechanism": "mechanism",
}
