"""Helpers for building small test corpora. All texts are synthetic."""

import random
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

# Column names that collide with the operators' intermediate columns.
COLLIDING_COLUMNS = "key Fields removed rest host count copy row_no found replaced length entropies value kind slice".split()


def table(spark, schema, rows):
    """Create a DataFrame from tuples, padding missing trailing fields with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def documents(spark, rows):
    """Create a documents DataFrame from tuples of ID, text and, optionally, language and source."""
    return table(spark, DOCUMENT_SCHEMA, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def with_colliding_columns(df, *extra_columns):
    return df.withColumns(
        {name: F.lit("own") for name in (*COLLIDING_COLUMNS, *extra_columns)}
    )


def preserves_colliding_columns(df):
    return df.select(*COLLIDING_COLUMNS).distinct().collect() == [
        ("own",) * len(COLLIDING_COLUMNS)
    ]


def generate_text(seed, n_words, alphabet=ascii_lowercase):
    """Generate a text of ``n_words`` random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(n_words)
    )


def collect_by_id(df):
    return {row.doc_id: row for row in df.collect()}


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))
