"""Small synthetic test corpora generated from random syllables."""

import random
from contextlib import contextmanager

import pyarrow as pa

_SYLLABLES = ("ka", "lo", "mi", "ne", "su", "ta", "vé", "ri")
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
}
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc",
    "original",
    "piece",
    "node",
    "lines",
    "removed",
    "id",
    "group_rows",
    "a.b",
)


def words(rng, count):
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(rng, count):
    return " ".join(words(rng, count))


def table(spark, rows, schema):
    fields = [
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, schema.split(", "))
    ]
    records = [
        {name: value for (name, _), value in zip(fields, row, strict=True)}
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(fields)))


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'kept' AS `{name}`" for name in CONFLICTING_COLUMNS))


def make_corpus(spark, rows):
    return with_conflicting_columns(table(spark, rows, "doc_id bigint, text string"))


def make_edge_case_rows(first_id):
    """Return rows with null, empty and blank texts, a very long text and word, a duplicate row and a null ID."""
    rng = random.Random(first_id)
    texts = [
        None,
        "",
        " \n\t ",
        random_text(rng, 200_000),
        "x" * 70_000,
        random_text(rng, 30),
    ]
    rows = list(enumerate(texts, first_id))
    return [*rows, rows[-1], (None, random_text(rng, 30))]


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))


@contextmanager
def many_partitions(spark, count=16):
    overrides = {
        "spark.sql.shuffle.partitions": count,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    overrides["spark.sql.autoBroadcastJoinThreshold"] = -1
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
