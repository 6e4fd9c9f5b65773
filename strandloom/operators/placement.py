"""Assign taxonomy to bins using a catalog of draft genomes, falling back to ranks above species."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strandloom.functions.kmers import explode_peptides
from strandloom.functions.sql import exprs, quoted_list
from strandloom.operators.classification import COMMON_ANCESTOR
from strandloom.operators.genes import call_orfs
from strandloom.operators.genomes import genome_similarities, identity, index_genomes
from strandloom.operators.kmer_lookup import KmerIndex
from strandloom.operators.ordering import first_row_per_group
from strandloom.runtime.parallel import run_concurrently
from strandloom.runtime.scratch import materialize
from strandloom.schemas import BIN, CONTIG

_HIGHER_RANKS = ("genus", "family", "order", "class", "phylum", "superkingdom")


def _build_peptide_index(records: DataFrame, k: int) -> KmerIndex:
    genes = call_orfs(
        records.selectExpr("ref_id AS sample_name", "'' AS contig_id", "seq")
    )
    peptides = explode_peptides(
        genes.selectExpr("sample_name AS ref_id", "protein AS seq"), k
    )
    return KmerIndex(peptides.select("kmer", "ref_id").distinct())


def _place_by_proteins(
    members: DataFrame,
    contigs: DataFrame,
    genomes: DataFrame,
    index: KmerIndex,
    k: int,
    min_shared: int,
) -> DataFrame:
    """Per bin, find the common ``ancestor`` of genomes sharing at least half as many peptides as the best match."""
    genes = call_orfs(contigs.join(members, CONTIG, "left_semi")).selectExpr(
        *CONTIG, "protein AS seq"
    )
    peptides = explode_peptides(
        genes.join(members, CONTIG).select(*BIN, "seq"), k, sieve=index.sieve
    )
    return (
        index.join(peptides.select(*BIN, "kmer").distinct())
        .groupBy(*BIN, "ref_id")
        .count()
        .selectExpr("*", f"max(count) OVER (PARTITION BY {', '.join(BIN)}) AS best")
        .filter(f"best >= {min_shared} AND 2 * count >= best")
        .join(genomes.selectExpr("ref_id", "reverse(path.taxid) AS lineage"), "ref_id")
        .groupBy(*BIN)
        .agg(*exprs(f"{COMMON_ANCESTOR} AS ancestor", "'proteins' AS fallback"))
    )


def place_bins(
    members: DataFrame,
    contigs: DataFrame,
    catalog: DataFrame,
    taxon_paths: DataFrame,
    peptide_length: int = 11,
    min_shared_peptides: int = 20,
) -> DataFrame:
    """Find each bin's closest genome in a ``genome_catalog`` and assign the bin a taxon and ``lineage``.

    A bin within that genome's ``ani_radius`` is assigned its species, with ``method`` set to ``identity``.
    Proteins are more conserved than DNA, so other bins fall back to ``proteins`` and are placed at genus
    level or above if they share enough peptides with a genome. Genomes of unknown taxa are ignored.
    """
    genomes = catalog.join(taxon_paths, "taxid").selectExpr(
        "string(genome_id) AS ref_id", "*"
    )
    records = materialize(
        genomes.selectExpr("ref_id", "explode(seq_records.seq) AS seq").filter(
            "seq IS NOT NULL"
        )
    )
    genomes = genomes.drop("seq_records")

    def find_closest_genomes() -> DataFrame:
        similarities = genome_similarities(members, contigs, index_genomes(records))
        best_matches = first_row_per_group(
            similarities.join(genomes, "ref_id"), BIN, "j DESC, genome_id"
        ).selectExpr(
            *BIN,
            "genome_id",
            f"{identity('j')} AS ani",
            "if(ani >= ani_radius, taxid, NULL) AS own_taxid",
        )
        return materialize(
            members.select(*BIN).distinct().join(best_matches, BIN, "left")
        )

    closest_genomes, index = run_concurrently(
        members.sparkSession,
        find_closest_genomes,
        lambda: _build_peptide_index(records, peptide_length),
    )
    unplaced_members = members.join(
        closest_genomes.filter("own_taxid IS NULL"), BIN, "left_semi"
    )
    fallback_taxa = _place_by_proteins(
        unplaced_members, contigs, genomes, index, peptide_length, min_shared_peptides
    )
    rank_filter = f"if(method = 'identity', t.rank = 'species', t.rank IN ({quoted_list(_HIGHER_RANKS)}))"
    path_to_root = (
        "slice(path, int(array_position(path.taxid, taxon.taxid)), size(path))"
    )
    return (
        closest_genomes.join(fallback_taxa, BIN, "left")
        .selectExpr(
            "*",
            "if(own_taxid IS NULL, coalesce(fallback, 'none'), 'identity') AS method",
            "coalesce(own_taxid, ancestor) AS taxid",
        )
        .join(taxon_paths, "taxid", "left")
        .selectExpr("*", f"get(filter(path, t -> {rank_filter}), 0) AS taxon")
        .selectExpr(
            *BIN,
            "genome_id AS closest_genome_id",
            "ani",
            "method",
            "taxon.taxid",
            "taxon.rank AS taxon_rank",
            "taxon.name AS taxon_name",
            f"array_join(reverse({path_to_root}).name, ';', '') AS lineage",
        )
    )
