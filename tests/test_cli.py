"""End-to-end CLI tests, from input text files to a finished project."""

import json

import pytest

from strandloom.cli import main
from tests.support.brute_force import group_by_keys
from tests.support.text_files import (
    format_tsv,
    write_ontology,
    write_taxonomy,
    write_text,
)


def run(*args, **options):
    flags = (
        str(arg) for name, value in options.items() for arg in (f"--{name}", value)
    )
    main([*args, *flags])


def test_run_writes_job_output_and_refuses_to_overwrite(spark, small_dir, tmp_path):
    run("run", "assembly_stats", data=small_dir, out=tmp_path)
    assert spark.read.parquet(str(tmp_path / "assembly_stats.parquet")).count() == 4
    with pytest.raises(SystemExit, match="exists already"):
        run("run", "assembly_stats", data=small_dir, out=tmp_path)


def build_references(truth, work_dir):
    fasta_args = []
    for db_name, refs in group_by_keys(truth.refs.values(), "db_name").items():
        text = "".join(f">{ref['ref_id']} note\n{ref['seq']}\n" for ref in refs)
        fasta_args += [
            "--fasta",
            db_name,
            write_text(work_dir / f"{db_name}.fa.gz", text),
        ]
    columns = ("ref_id", "taxid", "aro_id", "marker_set", "ani_radius")
    nodes_path, names_path = write_taxonomy(truth, work_dir)
    run(
        "build-references",
        *fasta_args,
        annotations=write_text(
            work_dir / "notes.tsv",
            "\t".join(columns) + "\n" + format_tsv(truth.refs.values(), *columns),
        ),
        nodes=nodes_path,
        names=names_path,
        ontology=write_ontology(truth, work_dir),
        out=work_dir / "references",
    )
    return work_dir / "references"
