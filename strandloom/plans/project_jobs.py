"""Jobs that run an end-to-end workflow on a study. ``out_dir`` is the project folder; rerun to resume."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from strandloom.operators.resistance_counts import (
    TAXON_COLUMNS,
    build_nonzero_class_cells,
)
from strandloom.plans import inputs
from strandloom.runtime.scratch import frees_scratch, resolve_output_folder
from strandloom.schemas import BIN, CONTIG
from strandloom.settings import DEFAULTS, Methods, Settings
from strandloom.sources.study import Study
from strandloom.workflows import (
    from_contigs,
    from_reads,
    from_tool_results,
    genome_recovery,
)
from strandloom.workflows.project import Project


def _open(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    settings: Settings,
    index_dir: str | None = None,
) -> tuple[Study, Project]:
    """Open the study and its project. Resuming a project fails if the study's tables have changed."""
    study = Study(spark, data_dir, index_dir)
    project = Project(spark, resolve_output_folder(spark, out_dir), settings)
    if out_dir:
        project.require_unchanged("inputs", study.fingerprint())
    return study, project


@frees_scratch
def analyze_project(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    index_dir: str | None = None,
) -> DataFrame:
    """Run the full pipeline on the sample sheet and raw reads. Returns one row per valid sample."""
    study, project = _open(spark, data_dir, out_dir, settings, index_dir)
    return from_reads.analyze_project(
        project, study.sample_sheet, study.raw_reads, study.references
    )


@frees_scratch
def analyze_project_sensitive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    index_dir: str | None = None,
) -> DataFrame:
    """Run the full pipeline with multi-k assembly, the gene model and gapped searches.

    Returns one row per contig.
    """
    methods = Methods(multi_k_assembly=True, gene_model=True, gapped_search=True)
    study, project = _open(
        spark, data_dir, out_dir, replace(settings, methods=methods), index_dir
    )
    from_reads.analyze_project(
        project, study.sample_sheet, study.raw_reads, study.references
    )
    return from_reads.build_annotated_assembly(project)


@frees_scratch
def summarize_tool_results(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build all final tables from external tool results. Returns one row per valid sample."""
    study, project = _open(spark, data_dir, out_dir, settings)
    return from_tool_results.summarize_tool_results(project, study)


@frees_scratch
def resistance_from_contigs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    index_dir: str | None = None,
) -> DataFrame:
    """Report resistance by organism and drug class using only assembled contigs."""
    study, project = _open(spark, data_dir, out_dir, settings, index_dir)
    annotated = from_contigs.annotate_contigs(
        project, study.contigs, study.references, samples=study.contigs
    )
    nonzero_cells = build_nonzero_class_cells(annotated.class_matrix)
    return nonzero_cells.selectExpr(
        *CONTIG, "drug_class", *TAXON_COLUMNS, "args", "class_args"
    )


@frees_scratch
def recover_genomes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    index_dir: str | None = None,
) -> DataFrame:
    """Bin each assembly with two methods, select consensus bins, then assess and classify them."""
    study, project = _open(spark, data_dir, out_dir, settings, index_dir)
    depth, markers = project.stages(
        contig_depth=lambda: inputs.load_contig_depth(study),
        marker_genes=lambda: inputs.markers(study),
    )
    bins = genome_recovery.recover_genomes(
        project, study.contigs, depth, markers, study.references, samples=study.contigs
    )
    quality_columns = ["genome_size", "completeness", "contamination", "is_mag"]
    return bins.selectExpr(
        *BIN, "contigs", "bin_score", *quality_columns, "closest_ref_id", "species"
    )
