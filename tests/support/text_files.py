"""Helpers for writing a study's tables as the raw text files that users provide as input."""

import gzip
import json


def write_text(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        gzip.compress(text.encode()) if path.suffix == ".gz" else text.encode()
    )
    return str(path)


def write_ontology(truth, output_dir):
    genes = {
        row.pop("aro_id"): {"ARO_name": row.pop("aro_name"), **row}
        for row in truth.rows("ontology")
    }
    return write_text(output_dir / "ontology.json", json.dumps(genes, indent=1))


def write_taxonomy(truth, output_dir):
    def write_dmp(name, rows):
        return write_text(
            output_dir / name,
            "".join("\t|\t".join(map(str, row)) + "\t|\n" for row in rows),
        )

    taxa = truth.rows("taxonomy")
    nodes = [(t["taxid"], t["parent_taxid"], t["taxon_rank"], "", 0) for t in taxa]
    names = [
        (t["taxid"], n["name_text"], "", n["name_class"])
        for t in taxa
        for n in t["taxon_names"]
    ]
    return write_dmp("nodes.dmp", nodes), write_dmp("names.dmp", names)


def format_tsv(rows, *columns):
    return "".join(
        "\t".join("" if r[c] is None else str(r[c]) for c in columns) + "\n"
        for r in rows
    )
