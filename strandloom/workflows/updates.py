"""Incremental updates to stored results, without a full recompute."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from strandloom.functions.sql import quoted_list, string_array
from strandloom.operators import resistance_counts as counts
from strandloom.operators import taxonomy
from strandloom.operators.resistance_calls import annotate_args, diff_calls
from strandloom.runtime.scratch import materialize, materialize_with_count
from strandloom.schemas import QUERY
from strandloom.sinks.versioned import VersionedTable
from strandloom.sources.study import Study, filter_by_database
from strandloom.workflows.project import Project


class IncrementalClassMatrix:
    """A project's drug class matrix, updated incrementally as batches of samples arrive.

    Rows are stored sparsely (zeros omitted), so a class introduced by a later batch changes no existing
    row. The result does not depend on how samples are batched, ordered or reprocessed.
    """

    def __init__(self, project: Project):
        self._project = project
        self._rows = VersionedTable(project.spark, f"{project.folder}/matrix")
        self._classes = VersionedTable(
            project.spark, f"{project.folder}/present_classes"
        )

    def add_samples(self, study: Study, sample_names: Sequence[str]) -> None:
        """Upsert the given samples, deleting the rows of any that no longer have a matrix contig."""
        project = self._project
        sample_filter = (
            f"sample_name IN ({quoted_list(sample_names)})" if sample_names else "false"
        )
        paths = project.stage(
            "taxon_paths", lambda: taxonomy.taxon_paths(study.taxonomy)
        )
        hits = filter_by_database(study.protein_hits, "arg_protein").filter(
            sample_filter
        )
        calls = annotate_args(hits, study.ontology, project.settings.rescue_window)
        contig_taxa = taxonomy.contig_taxa(
            study.taxon_calls.filter(sample_filter),
            paths,
            study.contigs.filter(sample_filter),
        )
        self._rows.upsert(
            counts.join_contig_taxa(
                counts.contig_profiles(calls, "drug_class"), contig_taxa
            ),
            project.spark.sql(
                f"SELECT explode({string_array(sample_names)}) AS sample_name"
            ),
        )
        self._refresh_classes()

    def _refresh_classes(self) -> None:
        drug_classes = (
            self.profiles()
            .selectExpr("explode(map_keys(counts)) AS drug_class")
            .distinct()
        )
        self._classes.replace(drug_classes, self._rows.version)

    def profiles(self) -> DataFrame:
        """Return one row per matrix contig across all samples added so far."""
        return self._rows.read()

    def present_classes(self) -> list[str]:
        """Return the drug classes present in any sample, refreshed in case the last batch was interrupted."""
        self._refresh_classes()
        return counts.sorted_terms(self._classes.read(), "array(drug_class)")

    def class_totals(self) -> DataFrame:
        """Return per-sample contig and call counts for every drug class present in any sample."""
        return counts.compute_class_totals(self.profiles(), self.present_classes())


def merge_calls(spark: SparkSession, table_path: str, calls: DataFrame) -> DataFrame:
    """Sync a stored table of resistance calls to match ``calls``, and return each gene's change.

    Only changed calls are written, in one atomic commit, so an interruption leaves the old table intact.
    """
    table = VersionedTable(spark, table_path)
    calls = materialize(calls)
    existing_calls = table.read() if table.exists() else calls.limit(0)
    changes, num_changed = materialize_with_count(
        diff_calls(existing_calls, calls), "count_if(differs)"
    )
    if num_changed or not table.exists():
        changed_keys = changes.filter("differs").select(*QUERY)
        table.upsert(
            calls.join(changed_keys, QUERY, "left_semi").selectExpr(*calls.columns),
            changed_keys,
        )
    return changes.drop("differs")
