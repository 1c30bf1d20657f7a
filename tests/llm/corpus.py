"""A small test corpus. All texts, pages and labels are synthetic; the toxic and malformed ones are intentional."""

import random
from collections.abc import Iterable
from itertools import product
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from scoreloom.runtime import create_small_dataframe

WORDS = [
    "".join(syllables)
    for syllables in product(["ka", "lo", "mi", "ñu", "pe", "rä", "so", "tu"], repeat=3)
]
TOXIC_WORDS = ["idiot", "moron", "loser", "worthless", "scum", "trash"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "One",
    "two Words",
    "?!",
    "É é ß İ \x00   \U0001f600",
    "again " * 70,
]
# Names of intermediate columns that could collide with input columns.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "bucket",
        "chain",
        "lane",
        "words",
        "position",
        "term",
        "n_tokens",
        "n_words",
        "weight",
        "epoch",
    ),
    *(
        "origin",
        "fingerprint",
        "cleared",
        "labels",
        "row",
        "uses",
        "copy",
        "col",
        "original",
        "_salt",
        "a.b",
    ),
)
SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}
CLEAN = range(120)
TOXIC = range(200, 260)
COPIES = range(300, 400)
LEAKS = range(500, 506)
LONG = 600


def generate_text(draw: random.Random, length: int) -> str:
    """Generate a text of ``length`` random words that is unlikely to share a long passage with any other."""
    return " ".join(draw.choices(WORDS, k=length))


def generate_toxic_text(draw: random.Random, length: int) -> str:
    """Generate random text with three toxic words mixed in."""
    words = [*generate_text(draw, length).split(), *draw.choices(TOXIC_WORDS, k=3)]
    return " ".join(draw.sample(words, len(words)))


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with up to three partitions and extra columns that test for name collisions."""
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, schema).coalesce(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant string column for each name in ``CONFLICTING_COLUMNS``."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def generate_tables() -> dict[str, list[tuple]]:
    """Generate the rows of each corpus table.

    About a third of the documents are duplicates or near-duplicates. The rest include toxic texts, benchmark leaks,
    license notices, a long text and edge cases.
    """
    rng = random.Random(5)
    items = {
        2: generate_text(rng, 30),
        10: generate_text(rng, 12),
        11: "Rare, short ITEM",
        12: None,
        13: "...",
    }
    texts = {doc_id: generate_text(rng, rng.randint(25, 90)) for doc_id in CLEAN}
    texts[
        1
    ] += "\nReleased under the MIT License. CC BY-NC, cc by nc. All rights reserved."
    texts[2] = (
        f"Apache License, Version 2.0 {texts[2]} {' '.join(texts[3].split()[:24])}"
    )
    texts |= {doc_id: generate_toxic_text(rng, rng.randint(25, 90)) for doc_id in TOXIC}
    texts |= {
        doc_id: texts[0].replace("k", "K", doc_id % 3).replace(" ", "\n", doc_id % 2)
        for doc_id in COPIES
    }
    leaks = [
        items[2],
        f"{items[10]}. {items[2]}",
        " ".join(items[2].split()[5:15]),
        "rare short item",
    ]
    texts |= {
        doc_id: f"{generate_text(rng, 30)} {leaks[doc_id % 4]} {generate_text(rng, 9)}"
        for doc_id in LEAKS
    }
    texts |= {
        LONG: generate_text(rng, 6000),
        **dict(enumerate(EDGE_CASE_TEXTS, start=-len(EDGE_CASE_TEXTS))),
    }
    return {
        "documents": [
            (doc_id, text, rng.choice(["web"] * 7 + ["books", "code", None]))
            for doc_id, text in texts.items()
        ],
        "benchmark": list(items.items()),
        "labels": [
            *(
                (doc_id, int(doc_id in TOXIC))
                for doc_id in [*CLEAN, *TOXIC]
                if doc_id % 4
            ),
            (4, None),
            (9999, 1),
        ],
        "pages": [
            (doc_id, f"https://example.org/{doc_id}" if doc_id % 9 else None, text)
            for doc_id, text in texts.items()
        ],
    }


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every corpus table as Parquet and return the directory. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def run_sql_to_arrow(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql).arrow())
