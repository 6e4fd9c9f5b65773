"""The ``strandloom`` command-line interface."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from strandloom.operators.samples import file_manifest
from strandloom.plans.catalog import JOBS
from strandloom.runtime import files
from strandloom.runtime.scratch import scratch_scope
from strandloom.runtime.session import get_cluster_session, get_local_session
from strandloom.settings import DEFAULTS, Settings
from strandloom.sinks.tables import write_parquet
from strandloom.sources import catalogs
from strandloom.sources.stored_index import StoredIndex
from strandloom.sources.study import Study
from strandloom.workflows import file_jobs
from strandloom.workflows.from_fastq import FastqStudy
from strandloom.workflows.from_result_files import import_study_files
from strandloom.workflows.indexing import extend_index
from strandloom.workflows.project import Project

_Command = Callable[[SparkSession, argparse.Namespace], DataFrame]


def _build_references(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Convert reference FASTA files, the taxonomy and the ontology to the tables that analyses read."""
    tables = {
        "ref_seqs": catalogs.scan_references(spark, dict(args.fasta), args.annotations),
        "taxonomy": catalogs.scan_taxonomy(spark, args.nodes, args.names),
        "ontology": catalogs.scan_ontology(spark, args.ontology),
    }
    for name, df in tables.items():
        write_parquet(
            df,
            f"{args.out}/{name}.parquet",
            by=["db_name"] if name == "ref_seqs" else [],
        )
    return Study(spark, args.out).ref_seqs.groupBy("db_name").count()


def _extend_index(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Index the reference sequences that the index in OUT does not hold yet, or start that index."""
    index = extend_index(
        StoredIndex.at(spark, args.out), Study(spark, args.references).ref_seqs
    )
    return index.table("references").groupBy("db_name").count()


def _analyze(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Analyze the FASTQ files of a sample sheet. Run it again to resume, or to add or repair samples."""
    references = Study(spark, args.references, args.index).references
    return FastqStudy(spark, args.out).update(
        catalogs.scan_samples(spark, args.sheet), references, args.settings
    )


def _import_results(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build the final tables from a folder of outside tools' files."""
    return import_study_files(Project(spark, args.out, args.settings), args.results)


def _ingest_fastq(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Convert the FASTQ files of a sample sheet to a table of valid reads."""
    return file_jobs.ingest_fastq_files(
        file_manifest(catalogs.scan_samples(spark, args.sheet)), args.out
    )


def _call_resistance(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Call resistance genes from 12-column protein search results, one folder per sample."""
    return file_jobs.call_resistance_from_files(
        spark, args.hits, args.ontology, args.out, args.window
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one job on a study's Parquet tables. Its main result goes to OUT/JOB.parquet."""
    job = JOBS[args.job]
    all_options = {
        "out_dir": args.out,
        "settings": args.settings,
        "index_dir": args.index,
    }
    options = {
        key: value
        for key, value in all_options.items()
        if key in inspect.signature(job).parameters
    }
    if args.settings != DEFAULTS and "settings" not in options:
        raise SystemExit(f"{args.job} takes no settings")
    output_path = f"{args.out}/{args.job}.parquet"
    if files.exists(spark, output_path):
        raise SystemExit(f"{output_path} exists already")
    write_parquet(job(spark, args.data, **options), output_path, by=())
    return spark.read.parquet(output_path)


def _read_settings(path: str) -> Settings:
    return Settings.from_dict(json.loads(Path(path).read_text(encoding="utf-8")))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="strandloom", description="Metagenomics on Spark."
    )
    parser.add_argument(
        "--cores", type=int, help="run on this machine; leave out under spark-submit"
    )
    parser.add_argument(
        "--memory", default="8g", help="memory for a run on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, run: _Command, *flags: str, settings: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for flag in (*flags, "--out"):
            subparser.add_argument(flag, required=True)
        if settings:
            subparser.add_argument(
                "--settings", type=_read_settings, default=DEFAULTS, help="a JSON file"
            )
        return subparser

    add_command(
        "build-references",
        _build_references,
        "--annotations",
        "--nodes",
        "--names",
        "--ontology",
    ).add_argument(
        "--fasta", nargs=2, action="append", required=True, metavar=("DATABASE", "PATH")
    )
    add_command("extend-index", _extend_index, "--references")
    analyze_parser = add_command(
        "analyze", _analyze, "--sheet", "--references", settings=True
    )
    add_command("import-results", _import_results, "--results", settings=True)
    add_command("ingest-fastq", _ingest_fastq, "--sheet")
    resistance_parser = add_command("call-resistance", _call_resistance, "--ontology")
    resistance_parser.add_argument(
        "--hits", nargs="+", required=True, help="files or folders, plain or gzip"
    )
    resistance_parser.add_argument(
        "--window", type=float, default=DEFAULTS.rescue_window
    )
    run_parser = add_command("run", _run, "--data", settings=True)
    run_parser.add_argument("job", choices=JOBS, metavar="JOB", help=", ".join(JOBS))
    for command_parser in (analyze_parser, run_parser):
        command_parser.add_argument(
            "--index", help="the folder that the job reference_kmer_index stored"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = (
        get_local_session(args.cores, args.memory)
        if args.cores
        else get_cluster_session()
    )
    with scratch_scope():
        args.run(spark, args).show()
