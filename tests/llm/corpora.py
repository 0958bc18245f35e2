"""Small synthetic corpora for the tests."""

import re
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

# Names that collide with the operators' own columns or need quoting in SQL.
CONFLICTING_COLUMN_NAMES = [
    "row_key",
    "kept",
    "size",
    "copies",
    "content",
    "fingerprint",
    "c0",
    "TEXT",
    "Doc_ID",
    "a.b",
    "`x",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "\0",
    "nb\xa0sp wide\x85line",
    "\U0001f600 İ ▁mark \ufeff",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words):
    """Generate a deterministic sequence of random words that differs for each seed."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices("bdfgklmnprstaeiou", k=rng.randint(4, 8)))
        for _ in range(num_words)
    )


def table(spark, rows, column_names=("doc_id", "text", "source")):
    """Build a three-partition DataFrame with an ID, string columns and extra columns with conflicting names."""
    rows = [(*row, *[None] * (len(column_names) - len(row))) for row in rows]
    columns = [
        pa.array([row[i] for row in rows], pa.string() if i else pa.int64())
        for i in range(len(column_names))
    ]
    extra_columns = [
        pa.array([name] * len(rows), pa.string()) for name in CONFLICTING_COLUMN_NAMES
    ]
    return spark.createDataFrame(
        pa.table(columns + extra_columns, [*column_names, *CONFLICTING_COLUMN_NAMES])
    ).repartition(3)


def edge_case_rows():
    """Return rows covering null, empty and unusual texts, a null ID, a duplicate row, and an ID with two texts."""
    rows = [(900 + i, text, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)]
    return rows + [
        (None, generate_text(1, 60), None),
        *[(950, generate_text(2, 60), "odd")] * 2,
        (950, generate_text(3, 60), "odd"),
    ]


def read_table_rows(
    tables_dir, table_name="documents", columns=("doc_id", "text", "source")
):
    arrow_table = pq.read_table(
        f"{tables_dir}/{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def id_order(doc_id):
    return doc_id is None, doc_id or 0


def uses_python_udf(df):
    return re.search(
        "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
    )
