"""Helpers for reading corpus tables and locating tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from scoreloom.runtime import require_input

BYTE_BPE_FILE = "byte_bpe_50k.json"
WORD_PIECE_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``documents``, ``pages``, ``benchmark`` or ``labels`` from ``<data_dir>/<table>.parquet``."""
    path = f"{data_dir.rstrip('/')}/{table}.parquet"
    require_input(spark, path)
    return spark.read.parquet(path)


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return a file's path in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``). Only the submitting machine needs it."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(
            "Pass the folder of tokenizer files, or name it in TOKENIZER_DIR."
        )
    return os.path.join(tokenizer_dir, filename)
