"""A small synthetic study with known ground truth and many edge-case rows.

All sequences, names, logs and reports, including the deliberately malformed ones, are synthetic test
data. Two bacterial genomes and a plasmid carry known marker and resistance genes.
"""

import json
import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from strandloom import schemas
from strandloom.settings import Binning, Settings
from tests.support.sequences import (
    encode,
    mutate_protein,
    random_dna,
    random_protein,
    rc,
    substitute,
)

# The genomes are tiny, so bins may be small and their composition noisy.
SETTINGS = Settings(
    binning=Binning(max_distance=0.045, max_depth_ratio=2, min_bin_size=3_000)
)
SPECIAL_CHARS_SAMPLE = "a b/c=%41+é"
ADAPTER = "CTGTCTCTTATACACATCT"
MARKER_SETS = {
    "B1": "bacteria",
    "B2": "bacteria",
    "B3": "bacteria",
    "B4": "bacteria",
} | {
    "A1": "archaea",
    "A2": "archaea",
    "P1": "plasmid",
    "V1": "virus",
    "C1": "chromosome",
    "N1": None,
}
ONTOLOGY = [
    ("3000001", "geneA", "penam; cephalosporin", "one; two", "family A", "breakdown"),
    ("3000002", 'gene(6\')-B.1, "x"', " aminoglycoside ;;β-lactam", "", None, "export"),
    ("3000003", "GENEA", "penam; penam", None, "family A", "breakdown"),
    ("3000004", "geneD", "glycopeptide;Penam", "two", "family D", None),
    ("0300005", "geneA", None, None, None, None),
]
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def _build_taxonomy():
    def make_taxon(taxid, parent_taxid, rank, name):
        names = [
            ("older name", "synonym"),
            (name, "scientific name"),
            ("later", "scientific name"),
        ]
        name_records = [
            {"name_text": text, "name_class": name_class} for text, name_class in names
        ]
        return taxid, parent_taxid, rank, name_records if name else name_records[:1]

    return [
        make_taxon(1, 1, "no rank", "root"),
        make_taxon(2, 1, "superkingdom", "Bacteria"),
        make_taxon(3, 1, "superkingdom", "Viruses"),
        make_taxon(4, 2, "phylum", "Fictiota"),
        make_taxon(5, 4, "clade", 'the "odd", clade'),
        make_taxon(6, 5, "family", "Fictiaceae"),
        make_taxon(10, 6, "genus", "Alphella"),
        make_taxon(11, 6, "genus", "Bétella"),
        make_taxon(100, 10, "species", "Alphella prima"),
        make_taxon(101, 10, "species", None),
        make_taxon(110, 11, "species", 'Bétella "secunda", sp.'),
        make_taxon(1000, 100, "strain", "Alphella prima K1"),
        make_taxon(300, 3, "species", "Alphella phage"),
        make_taxon(900, 901, "genus", "Loopia"),
        make_taxon(901, 900, "family", "Loopiaceae"),
        make_taxon(950, 949, "species", "Orphana sola"),
    ]


class _GroundTruth:
    def __init__(self, rng):
        self.markers = {name: random_protein(rng, 90) for name in MARKER_SETS}
        self.args = {row[0]: random_protein(rng, 150) for row in ONTOLOGY}
        self.own = {
            taxid: [random_protein(rng, 130) for _ in range(12)] for taxid in (100, 110)
        }
        self.shared = random_protein(rng, 120)
        self.arg_dna = {aro: encode(rng, protein) for aro, protein in self.args.items()}
        single_copy_markers = [self.markers[f"B{n}"] for n in range(1, 5)]

        def build_replicon(proteins, aro, gc):
            genes = [encode(rng, protein, gc) for protein in proteins] + [
                self.arg_dna[aro]
            ]
            rng.shuffle(genes)
            genes_with_spacers = (
                random_dna(rng, 40, gc) + rng.choice([str, rc])("TAA" + g)
                for g in genes
            )
            return "".join(genes_with_spacers) + random_dna(rng, 60, gc)

        self.genomes = {
            100: build_replicon(
                [*self.own[100], *single_copy_markers, self.shared], "3000001", 0.25
            ),
            110: build_replicon(
                [*self.own[110], *single_copy_markers], "3000003", 0.75
            ),
        }
        self.plasmid = build_replicon(
            [self.markers["P1"], random_protein(rng, 300)], "3000002", 0.5
        )
        self.both_hosts = random_dna(rng, 300)
        self.human = random_dna(rng, 1_500) + "ACGGT" * 80 + "N" * 30 + self.both_hosts
        self.host = self.both_hosts + random_dna(rng, 33_000)


def _build_ref_seqs(rng, truth):
    def make_ref(
        ref_id, db_name, seq, taxid=None, aro_id=None, marker_set=None, radius=None
    ):
        return ref_id, db_name, seq, taxid, aro_id, marker_set, radius

    protein_taxa = [(t, p) for t, proteins in truth.own.items() for p in proteins] + [
        (1000, truth.shared),
        (110, truth.shared.lower()),
        (950, truth.own[110][0]),
        (None, truth.own[100][1]),
        (77, truth.own[100][2]),
        (101, truth.own[100][3][:40] + "X" + truth.own[100][3][41:]),
    ]
    return [
        make_ref("chrH", "human", truth.human[:700].lower() + truth.human[700:]),
        make_ref("chrA", "host", truth.host),
        make_ref("tiny", "host", "ACGT"),
        make_ref("G100", "genome", truth.genomes[100], taxid=100, radius=95.0),
        make_ref("G100b", "genome", rc(truth.genomes[100]), taxid=101, radius=95.0),
        make_ref("G110", "genome", truth.genomes[110], taxid=110, radius=95.0),
        make_ref("Gx", "genome", truth.plasmid + random_dna(rng, 900)),
        *(
            make_ref(f"R{aro}", "arg_dna", dna, aro_id=aro)
            for aro, dna in truth.arg_dna.items()
        ),
        make_ref(
            "R1b",
            "arg_dna",
            substitute(truth.arg_dna["3000001"], 200),
            aro_id="3000001",
        ),
        make_ref("R0", "arg_dna", truth.genomes[110][:300]),
        make_ref("R9", "arg_dna", truth.genomes[100][-300:], aro_id="3999999"),
        *(
            make_ref(f"CARD:{aro}", "arg_protein", protein)
            for aro, protein in truth.args.items()
        ),
        make_ref(
            "CARD_WT:3000003",
            "arg_protein",
            mutate_protein(rng, truth.args["3000003"], 0.05),
        ),
        make_ref("BG_0", "arg_protein", truth.args["3000001"].lower()),
        *(
            make_ref(
                f"BG_{n}",
                "arg_protein",
                "XX" + mutate_protein(rng, truth.args["3000002"], 0.3),
            )
            for n in range(1, 20)
        ),
        *(
            make_ref(m, "marker", truth.markers[m], marker_set=kind)
            for m, kind in MARKER_SETS.items()
        ),
        *(
            make_ref(f"T{n}", "taxon_protein", p, taxid=t)
            for n, (t, p) in enumerate(protein_taxa)
        ),
    ]


def _build_edge_case_mates(rng, truth):
    """Return first mates as (sequence, quality) pairs, each a boundary case for one rule."""

    def make_dna(length):
        return random_dna(rng, length)

    def mutate_outside_kmers(*starts):
        preserved_positions = {start + i for start in starts for i in range(21)}
        return substitute(
            truth.human[200:300], *(set(range(100)) - preserved_positions)
        )

    high_quality_seqs = [
        make_dna(60).lower() + ADAPTER + make_dna(21),
        make_dna(70) + ADAPTER[:4],
        make_dna(70) + "A" + ADAPTER[:3],
        make_dna(29) + ADAPTER,
        ADAPTER + make_dna(40),
        make_dna(50) + "A" + "G" * 10,
        make_dna(50) + "A" + "G" * 9,
        make_dna(40) + "T" + "G" * 12 + ADAPTER[:9],
        make_dna(50) + "N.nRN" + make_dna(20),
        make_dna(50) + "NNNNNN" + make_dna(20),
        "G" * 80,
        truth.human[100:200],
        rc(truth.host[31_990:32_012]) + make_dna(40),
        truth.both_hosts[:100],
        "ACGGT" * 20,
        mutate_outside_kmers(5),
        mutate_outside_kmers(5, 60),
        rc(mutate_outside_kmers(0, 79)),
        mutate_outside_kmers(5, 60)[:40] + mutate_outside_kmers(5, 60)[41:],
    ]
    return [(seq, "F" * len(seq)) for seq in high_quality_seqs] + [
        (make_dna(50), "@" + "4" * 20 + "5" * 29),
        (make_dna(50), "+" + "4" * 20 + "?" * 29),
        (make_dna(40), "é" + ">" * 39),
        (None, "FFF"),
        ("", ""),
        (make_dna(50), None),
        (make_dna(50), "F" * 49),
    ]


def _build_raw_reads(rng, truth):
    rows = []

    def add_read(sample, read_id, *mates):
        for mate, (seq, qual) in enumerate(mates, start=1):
            timestamp = datetime(2025, 3, 3, tzinfo=timezone.utc) + timedelta(
                hours=rng.randrange(72)
            )
            rows.append((sample, read_id, mate, seq, qual, timestamp))

    read_sources = [
        ("s1", truth.genomes[100], 12),
        ("s1", truth.genomes[110], 33),
        ("s1", truth.plasmid * 2, 40),
        ("s10", truth.genomes[110], 30),
        (SPECIAL_CHARS_SAMPLE, truth.genomes[100][:2_500], 25),
        ("stray", truth.plasmid, 400),
    ]
    for source_idx, (sample, genome, step) in enumerate(read_sources):
        for start in range(0, len(genome) - 250, step):
            fragment = rng.choice([str, rc])(genome[start : start + 250])
            mate1 = substitute(
                fragment[:100], *rng.sample(range(100), rng.random() < 0.1)
            )
            add_read(
                sample,
                f"r{source_idx % 3}:{start}",
                (mate1, "F" * 100),
                (rc(fragment)[:100], "I" * 100),
            )
    for sample in ("s1", "0042", "pool_S1", "pool_S2"):
        for idx, mate in enumerate(_build_edge_case_mates(rng, truth)):
            add_read(sample, f"odd{idx}/1", mate, ("AC" * 30, "F" * 60))
        add_read(sample, "orphan", ("ACCA" * 15, "F" * 60))
    add_read("all_lost", "orphan", ("ACCA" * 15, "F" * 60))
    rows += rng.sample(rows, 60)
    rng.shuffle(rows)
    return rows


def _build_contigs(rng, truth):
    def split_with_overlap(genome, size):
        return [
            genome[start : start + size + 30]
            for start in range(0, len(genome) - 30, size)
        ]

    hairpin = random_dna(rng, 15)
    hairpin += rc(hairpin)
    chimera = (
        truth.genomes[100][1_600:1_630]
        + random_dna(rng, 340)
        + truth.genomes[110][1_700:1_730]
    )
    assemblies = {
        "s1": [
            *split_with_overlap(truth.genomes[100], 1_600),
            *split_with_overlap(truth.genomes[110], 1_700),
            truth.plasmid + truth.plasmid[:30],
            chimera,
            random_dna(rng, 400) + hairpin,
            "N" * 1_505,
            "AC" * 800,
            random_dna(rng, 151),
            "ATG",
        ],
        "s10": split_with_overlap(
            truth.genomes[110][:2_000] + "NNNRN" + truth.genomes[110][2_005:], 600
        ),
        SPECIAL_CHARS_SAMPLE: split_with_overlap(truth.genomes[100], 4_300),
        "0042": [random_dna(rng, 220)],
    }
    rows = []
    for sample, sequences in assemblies.items():
        for contig_num, seq in enumerate(sequences, start=1):
            seq = rc(seq) if contig_num % 3 == 0 else seq[:50].lower() + seq[50:]
            header_attrs = (
                f" flag=0 multi=2.5 len={len(seq)}" if contig_num != 2 else " len=?"
            )
            rows.append(
                (sample, f"k30_{contig_num}", f">k30_{contig_num}{header_attrs}", seq)
            )
    return [
        *rows,
        ("s1", "scaffold", ">scaffold len=x len=7", truth.genomes[100][:330]),
    ]


def _build_alignments(rng, contigs, ref_seqs):
    cigars = ["100M"] * 6 + [
        "5S95M",
        "40M3D57M",
        "30M2I68M",
        "50=1X49=",
        "9M200N91M",
        "*",
        "10Q",
    ]
    flags = [99, 147, 83, 163] * 4 + [4, 73, 133, 355, 2147, 1123, 611]
    targets = [("assembly", sample, name, len(seq)) for sample, name, _, seq in contigs]
    targets += [
        ("arg_dna", "s1", r[0], len(r[2])) for r in ref_seqs if r[1] == "arg_dna"
    ]
    rows = []
    for db_name, sample, name, length in [*targets, ("assembly", "s1", "k30_999", 500)]:
        for idx in range(length // 60):
            mapping_fields = (
                name,
                rng.randrange(1, length),
                rng.randrange(61),
                rng.choice(cigars),
            )
            mate_fields = (
                "=",
                1,
                rng.randrange(-500, 500),
                "*",
                "*",
                rng.choice([0, 1, 3, 4, None]),
            )
            rows.append(
                (
                    sample,
                    db_name,
                    f"q{idx}",
                    rng.choice(flags),
                    *mapping_fields,
                    *mate_fields,
                )
            )
    for idx, flag in enumerate(
        [77, 141, 333, 141, 73, 133, 589, 141, 1101, 2125, 205, 77]
    ):
        unmapped = ("*", 0, 0, "*", "*", 0, 0, random_dna(rng, 20), '@"' * 10, None)
        rows += [
            (SPECIAL_CHARS_SAMPLE, db, f"u{idx // 2}", flag, *unmapped)
            for db in ("human", "host")
        ]
    return rows + rng.sample(rows, 40)


def _build_protein_hits(rng, contigs):
    background_hit = ("BG_1", 100.0, 200.0)
    ranked_hits = {
        "k30_1_1": [("CARD:3000001", 95.0, 300.0)],
        "k30_1_2": [("CARD:3000003_snp_R123S", 90.0, 200.0)],
        "k30_1_3": [("CARD_WT:3000003", 99.0, 400.0), ("CARD:3000001", 99.0, 400.0)],
        "k30_1_4": [("CARD:0300005", None, None)],
        "k30_2_1": [background_hit, ("CARD:3000001", 99.0, 198.0)],
        "k30_2_2": [
            background_hit,
            ("CARD:3000001", 98.9, 200.0),
            ("CARD:3000001", 100.0, 197.9),
        ],
        "k30_2_3": [background_hit, ("CARD:3000003_snp_R123S", 100.0, 200.0)],
        "k30_2_4": [
            background_hit,
            ("CARD_WT:3000003", 100.0, 200.0),
            ("CARD:3000003", 99.5, 199.0),
            ("CARD:3000001", 100.0, 200.0),
        ],
        "k30_2_5": [("BG_1", None, None), ("CARD:3000001", 100.0, 200.0)],
        "k30_3_1": [background_hit] * 9 + [("CARD:3000004", 100.0, 200.0)],
        "k30_3_2": [background_hit] * 10 + [("CARD:3000002", 100.0, 200.0)],
        "k30_4_1": [("CARD:3999999", 30.0, 40.0)],
        "k30_11_1": [("CARD:3000002", 80.0, 90.0)],
        "scaffold": [("card:3000001", 90.0, 90.0), ("CARD:3000002", 90.0, 90.0)],
    }
    hits = [
        (sample, "arg_protein", query, hit)
        for sample, step in (("s1", 1), ("s10", 2), (SPECIAL_CHARS_SAMPLE, 3))
        for query in list(ranked_hits)[::step]
        for hit in ranked_hits[query]
    ]
    for sample, contig, _, _ in contigs:
        contig_num = int(contig[4:]) if contig.startswith("k30_") else 0
        overrides = {
            11: ["P1", "P1", "V1"],
            13: ["V1"],
            14: ["V1", "P1"],
            0: ["N1", "gone", "A1"],
        }
        for gene_idx, marker in enumerate(
            overrides.get(contig_num, [f"B{(contig_num - 1) % 5 % 4 + 1}"])
        ):
            for target in (marker, "A2"):
                hits.append(
                    (sample, "marker", f"{contig}_{gene_idx}", (target, 90.0, 99.0))
                )
    rows = [
        (
            sample,
            db,
            3 * line_num,
            query,
            target,
            pident,
            90,
            1,
            0,
            1,
            90,
            1,
            90,
            1e-200,
            score,
        )
        for line_num, (sample, db, query, (target, pident, score)) in enumerate(hits)
    ]
    rng.shuffle(rows)
    return rows


def _build_taxon_calls(rng, contigs):
    taxa = [100, 10, 1000, 101, 100, 110, 110, 11, 300, 900, 110, 950, 77, 4, 0]
    calls = [
        (row[0], "contig", row[1], taxa[n % len(taxa)]) for n, row in enumerate(contigs)
    ]
    calls += [("s1", "contig", "k30_999", 100), ("0042", "read", "r0", 0)]
    calls += [
        (s, "read", f"r{n}", rng.choice(taxa))
        for s in ("s1", "s10", SPECIAL_CHARS_SAMPLE)
        for n in range(80)
    ]
    rows = [
        (sample, kind, "C" if taxid else "U", name, taxid)
        for sample, kind, name, taxid in calls
    ]
    return rows + rng.sample(rows, 25)


def _build_bin_lines():
    def make_metabat_rows(sample, label, *contig_nums):
        return [(sample, "metabat", f"bin.{label}", f"k30_{n}") for n in contig_nums]

    def make_metacoag_rows(sample, label, *contig_nums):
        return [
            (sample, "metacoag", "all.tsv", f"k30_{n} flag=0 len=9,{label}")
            for n in contig_nums
        ]

    return [
        *make_metabat_rows("s1", 1, 1, 2, 3, 3, 4, 999),
        *make_metabat_rows("s1", 2, 5, 6, 7, 8, 9),
        *make_metabat_rows("s1", 3, 14, 17),
        *make_metabat_rows("s1", "x", 10),
        *make_metacoag_rows("s1", "bin_1", 1, 2, 3, 4, 5, 12),
        *make_metacoag_rows("s1", "bin_2", 4, 6, 7, 8, 9, 10),
        *make_metacoag_rows("s1", "", 11),
        *make_metabat_rows("s10", 1, 1, 2, 3),
        *make_metacoag_rows("s10", "bin_1", 1, 2, 3),
        *make_metacoag_rows(SPECIAL_CHARS_SAMPLE, "../b.fa", 1, 2),
        ("s1", "metabat", "bin.1", " k30_13\t"),
        ("s1", "metabat", "bin.1", " "),
        ("s1", "metacoag", "all.tsv", "k30_11 flag=0 "),
        ("s1", "other", "bin.1", "k30_1"),
    ]


def _build_tool_reports():
    def make_tsv(*lines):
        return "".join(line.replace("|", "\t") + "\n" for line in lines)

    def make_manifest(*steps):
        return json.dumps(
            {"steps": [{"name": n, "output_files": files} for n, files in steps]}
        )

    quality_header = "Name|Completeness|Contamination|Genome_Size|Contig_N50|GC_Content"
    calls_header = (
        "user_genome|classification|closest_genome_reference|closest_genome_ani"
    )
    orf_header = (
        "ORF_ID|ID|Cut_Off|ARO|Best_Hit_ARO|Best_Identities|Best_Hit_Bitscore|Drug Class|"
        "Percentage Length of Reference Sequence"
    )
    outputs = {
        "bac": ["s1/a.bac.summary.tsv", "s1/a.arc.summary.tsv", "s10/a.bac.summary.tsv"]
    }
    files = {
        ("s1/a/scores", "bin_scores"): make_tsv(
            "contigs|bin|bin_score",
            "5|metabat_bin_1|0.9",
            "6|metabat_bin_1|0.1",
            "x|only|N/A",
            "1||1",
        ),
        ("s1/b/scores", "bin_scores"): make_tsv(
            "bin|bin_score", "metabat_bin_1|0.2", "metabat_bin_2"
        ),
        ("s1/c/scores", "bin_scores"): make_tsv("bin|bin_score|contigs"),
        ("s1/quality", "bin_quality"): make_tsv(
            quality_header,
            "metabat_bin_1.fa|50|30|6520|1630|0.4",
            "metabat_bin_2.fa|49.99|0|100|10|0.5",
            "metacoag_bin_1.fa|99|1|100|10|",
            "metacoag_bin_2.fa|99|30.01|100|10|0.5",
            "x.fab.fa|N/A|1|1|1|1",
        ),
        ("s10/quality", "bin_quality"): make_tsv(
            quality_header, "metabat_bin_1.fa|80|2|1|1|1"
        ),
        ("s1/a.bac.summary.tsv", "genome_calls"): make_tsv(
            calls_header, "metabat_bin_1|s__A p|G100|99.5"
        ),
        ("s1/a.arc.summary.tsv", "genome_calls"): make_tsv(
            calls_header, "metabat_bin_2|wrong key|N/A|N/A"
        ),
        ("s1/old.bac.summary.tsv", "genome_calls"): make_tsv(
            calls_header, "metabat_bin_3|leftover|N/A|N/A"
        ),
        ("s10/a.bac.summary.tsv", "genome_calls"): make_tsv(
            calls_header, "metabat_bin_1|unlisted|N/A|N/A"
        ),
        ("s1/manifest", "genome_manifest"): make_manifest(
            ("screen", {}),
            ("classify", outputs),
            ("classify", {"bac": ["s1/old.bac.summary.tsv"]}),
        ),
        ("s10/manifest", "genome_manifest"): make_manifest(("classify", outputs))[:-1],
        ("s1/a/orfs", "orf_args"): make_tsv(
            orf_header,
            "k30_1_1 # 5|h1|Strict|3000001|geneA|99.5|300|penam|100",
            "k30_1_1 # 5|h2|Perfect|3000001|geneA|100|300|penam|100",
            "k30_2_7 # 9|h1|Perfect|0300005|geneA|100|N/A||15",
            "k30_3_1 # 1|h9|N/A|3000004|geneD|80|50|glycopeptide|15.01",
            "k30_4_1 # 1|h1|Strict|3000004|geneD|oops|60|glycopeptide|40",
            "|h1|Loose|1|x|1|1|x|99",
        ),
        ("s1/a/details", "orf_details"): json.dumps(
            {
                "k30_1_1 # 5": {"h2": {"evalue": 1}, "h1": {"evalue": 1e-250}},
                "k30_3_1 # 1": {},
            }
        ),
        ("s1/b/details", "orf_details"): json.dumps(
            {"k30_4_1 # 1": {"h1": {"evalue": 0.5}}}
        ),
    }
    rows = [
        (path, path.split("/")[0], kind, text) for (path, kind), text in files.items()
    ]
    special_chars_report = make_tsv(quality_header, "metacoag_.fa../b.fa|90|0|1|1|1")
    return [
        *rows,
        ("awkward/quality", SPECIAL_CHARS_SAMPLE, "bin_quality", special_chars_report),
    ]


def _build_result_files():
    mapping_header = "ARO Term|ARO Accession|All Mapped Reads|Average Percent Coverage|Reference Length"
    footer = "3|Viruses\nNA|unassigned\nNA|unclassified\n\n"
    files = {
        "s1/a/gene_mapping": f"{mapping_header}\n"
        + "geneA|3000001|12.00|90|861; 876\n" * 2
        + "edge|3000003|99.00|15|1\ngeneD|3000004|2.5|15.01\nnameless|NA|N/A|90|\n"
        + 'gene "x"|3000002|30|90|5\nx|1|1|NaN|1\n',
        "s1/b/gene_mapping": "Average Percent Coverage|All Mapped Reads|ARO Accession\n90.00|12|0300005\n",
        "s10/a/gene_mapping": f"{mapping_header}\n",
        "s1/a/gene_counts": "contig,#ARGs,geneA,GENEA,never\r\n"
        "k30_1,3,2.0,1,0\r\n,1,1,1,1\r\nk30_1,9,9,9,9\r\nk30_3,1,0,0,1\r\n",
        "s1/b/gene_counts": 'geneA,"gene(6\')-B.1, ""x""",contig,#ARGs\n5,5,k30_1,5\n1.5,"4",k30_2\n',
        "s10/a/gene_counts": "contig,#ARGs,unseen\n",
        "s10/a/class_counts": 'contig,#ARGs,β-lactam,"penam, 2nd"\nk30_1,2,,2\nk30_2,1,1,oops\nk30_3,1,1,0\n',
        "s1/a/species_abundance": f"taxon_id|taxon_name\n100|old name\n101|NA\nx|no key\n{footer}",
        "s1/b/species_abundance": f"taxon_id|taxon_name\n100|new name\n110|Bétella secunda\n{footer}",
        "s1/a/genus_abundance": f"taxon_id|taxon_name\n10|Alphella\n110|both ranks\n{footer}",
        "s10/a/genus_abundance": "taxon_id|taxon_name\n10|too few lines\n",
        "s1/a/depth": "contigName|totalAvgDepth\nk30_1|4.5\nk30_1|9\nk30_2|oops\n|1\n",
        "s1/a/arg_calls": "query,contig,ARO_name,classes\n"
        "g1,k30_1,geneA,penam\ng1,k30_2,,\n,k30_2,,\ng2,k30_1,new,\ng3,,,\n",
    }
    return [
        (path, *path.split("/")[::2], text.replace("|", "\t"))
        for path, text in files.items()
    ]


def _build_genome_catalog(rng, truth):
    def make_genome(genome_id, taxid, radius, *sequences):
        return (
            genome_id,
            taxid,
            radius,
            [{"record_id": n, "seq": seq} for n, seq in enumerate(sequences)],
        )

    def back_translate(proteins):
        return ["TAA" + encode(rng, protein, 0.3) for protein in proteins]

    genome = truth.genomes[100]
    fragments = [
        genome[:2_000].lower(),
        rc(genome[2_000:4_500]),
        None,
        "AC",
        genome[4_500:],
    ]
    return [
        make_genome(10, 101, 95.0, *fragments),
        make_genome(9, 1000, 97.0, *reversed(fragments)),
        make_genome(3, 77, 95.0, truth.genomes[110]),
        make_genome(4, 110, 95.0, *back_translate(truth.own[110])),
        make_genome(5, 101, None, *back_translate(truth.own[110][:9])),
        make_genome(6, 100, 95.0),
        (7, 100, 95.0, None),
    ]


def _build_control_reads(truth):
    reads = [
        truth.plasmid[start : start + 100]
        for start in range(0, len(truth.plasmid) - 100, 9)
    ]
    return [
        (n, "mock1", read, rc(read))
        for n, read in enumerate([*reads, substitute(reads[80], 50)])
    ]


def _build_catalog_proteins(truth):
    arg_seq = truth.args["3000004"]
    proteins = [
        arg_seq,
        arg_seq.lower(),
        arg_seq[:70] + "X" * 40 + arg_seq[70:],
        truth.shared + arg_seq,
        "Q" * 90,
        "",
        None,
    ]
    return [(n, "s1", protein) for n, protein in enumerate(proteins)]


def _build_run_logs():
    def make_qc_report(reads_before, reads_after, q30_rate):
        metrics = {
            "total_reads": reads_after,
            "total_bases": 1_400 * reads_after,
            "q30_rate": q30_rate,
        }
        stages = {
            "before_filtering": {"total_reads": reads_before},
            "after_filtering": metrics,
        }
        return json.dumps({"summary": stages, "histogram": [1, 2, 3]})

    stats_line = "9:00 - {} contigs, total 2500 bp, min 300 bp, max 1000 bp, avg 500 bp, N50 500 bp\n"
    logs = [
        ("s1", "qc_json", make_qc_report(1_000, 900, 0.93125)),
        (
            "s1",
            "human_filter",
            "[x] discarded 0\n[x] processed 350 reads\n[x] processed 1 reads\n",
        ),
        (
            "s1",
            "assembly",
            stats_line.format(9)
            + "restarted\n"
            + stats_line.format(5)
            + "9:10 - done\n",
        ),
        ("s1", "mapped_count", "630\n7\n"),
        ("s10", "qc_json", make_qc_report(1_600, 1_598, 0.9)),
        ("s10", "host_filter", "[x] processed 400 reads\n"),
        ("s10", "human_filter", "[x] processed 350 reads\n"),
        ("s10", "assembly", "9:00 - crashed\n"),
        ("s10", "mapped_count", ""),
        ("0042", "qc_json", make_qc_report(0, 0, 0)),
        ("0042", "host_filter", ""),
        ("0042", "human_filter", "[x] processed 0 reads\n"),
        (SPECIAL_CHARS_SAMPLE, "qc_json", make_qc_report(10, 8, 0.5)[:-6]),
        ("stray", "mapped_count", "5"),
    ]
    return [(f"{sample}/{kind}", sample, kind, text) for sample, kind, text in logs]


def build_tables():
    rng = random.Random(11)
    truth = _GroundTruth(rng)
    ref_seqs = _build_ref_seqs(rng, truth)
    contigs = _build_contigs(rng, truth)
    return {
        "sample_sheet": [
            ("s1", "a1.fastq.gz", "a2.fastq"),
            (" s1 ", "a1.fastq.gz ", "a2.fastq"),
            ("s10", "b1", "b2"),
            ("0042", "c1", "c2"),
            (SPECIAL_CHARS_SAMPLE, 'd,"1"', "d2"),
            ("no_data", "e1", "e2"),
            ("pool_S1", "f1", "f2"),
            ("pool_S1", "f1", None),
            ("pool_S2", "g", "g"),
            ("all_lost", " ", "h2"),
            (" ", "i1", "i2"),
        ],
        "raw_reads": _build_raw_reads(rng, truth),
        "contigs": contigs,
        "alignments": _build_alignments(rng, contigs, ref_seqs),
        "protein_hits": _build_protein_hits(rng, contigs),
        "taxon_calls": _build_taxon_calls(rng, contigs),
        "bin_lines": _build_bin_lines(),
        "tool_reports": _build_tool_reports(),
        "run_logs": _build_run_logs(),
        "ref_seqs": ref_seqs,
        "ontology": ONTOLOGY,
        "taxonomy": _build_taxonomy(),
        "result_files": _build_result_files(),
        "genome_catalog": _build_genome_catalog(rng, truth),
        "control_reads": _build_control_reads(truth),
        "catalog_proteins": _build_catalog_proteins(truth),
    }


def write_tables(tables, output_dir):
    nested_types = {
        "taxon_names": pa.list_(
            pa.struct([("name_text", pa.string()), ("name_class", pa.string())])
        ),
        "seq_records": pa.list_(
            pa.struct([("record_id", pa.int64()), ("seq", pa.string())])
        ),
    }
    for table_name, rows in tables.items():
        column_defs = getattr(schemas, table_name.upper()).split("<")[0].split(", ")
        schema = pa.schema(
            (n, nested_types.get(n) or _ARROW_TYPES[dtype])
            for n, dtype in map(str.split, column_defs)
        )
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{table_name}.parquet"
        )
