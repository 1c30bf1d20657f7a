"""Corpus preprocessing pipeline: toxicity filtering, near-deduplication, decontamination, mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the reference tables ``labels`` and ``benchmark``.
All but the last return rows of ``docs`` with the input schema unchanged, regardless of column names. Rows without a
``doc_id`` are dropped, null text is treated as empty, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit

from scoreloom.llm.decontamination import find_contamination
from scoreloom.llm.mixing import mix_sources
from scoreloom.llm.positional_index import PositionalIndex
from scoreloom.llm.queries import TRAINING_MIX
from scoreloom.llm.simhash import find_near_duplicates
from scoreloom.llm.tables import BYTE_BPE_FILE, read_table, resolve_tokenizer_path
from scoreloom.llm.texts import ID, apply_copy_counts
from scoreloom.llm.token_store import TokenStore
from scoreloom.llm.toxicity import CATEGORY_SEEDS, ClassifierChain
from scoreloom.runtime import keep_only_result, new_scratch_path, create_temp_folder


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain fitted on the labelled documents.

    Duplicate rows are kept or dropped together.
    """

    def compute_copy_counts() -> DataFrame:
        chain = ClassifierChain.fit(
            docs, read_table(spark, sf_dir, "labels"), seeds=CATEGORY_SEEDS
        )
        return _zero_copy_counts(chain.predict(docs).filter("is_toxic"))

    return apply_copy_counts(docs, keep_only_result(spark, compute_copy_counts))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Identical rows are also deduplicated."""

    def compute_copy_counts() -> DataFrame:
        return _changed_copy_counts(
            docs,
            find_near_duplicates(docs).select(col("component_id").alias(ID)).distinct(),
        )

    return apply_copy_counts(docs, keep_only_result(spark, compute_copy_counts))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Duplicate rows are kept or dropped together."""

    def compute_copy_counts() -> DataFrame:
        index = PositionalIndex.build(docs, create_temp_folder(spark, "postings"))
        return _zero_copy_counts(
            find_contamination(index, read_table(spark, sf_dir, "benchmark")).filter(
                "contaminated"
            )
        )

    return apply_copy_counts(docs, keep_only_result(spark, compute_copy_counts))


def resample_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the training mix: downsample large sources, upsample small ones and drop empty documents."""
    return apply_copy_counts(
        docs,
        keep_only_result(
            spark,
            lambda: _changed_copy_counts(docs, mix_sources(docs, TRAINING_MIX).draws),
        ),
    )


def write_token_store(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to a token store and return the record metadata read back from it.

    The store persists after the application exits. It is written to ``folder``, or to a new shared folder by default.
    The ``store`` column holds its path.
    """
    store = TokenStore.write(
        docs,
        folder or new_scratch_path(spark, "tokens"),
        resolve_tokenizer_path(BYTE_BPE_FILE),
    )
    records = store.scan(spark).withColumns(
        {"ids_crc32": crc32("token_ids"), "store": lit(store.folder)}
    )
    return records.drop("token_ids")


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", resample_sources),
    ("token_output", write_token_store),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = keep_only_result(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _zero_copy_counts(rejected_df: DataFrame) -> DataFrame:
    return rejected_df.select(ID, lit(0).alias("copies")).distinct()


def _changed_copy_counts(docs: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the ids whose row count differs between ``docs`` and ``target_df``, with the target count as ``copies``."""
    tagged_df = target_df.select(ID, lit(1).alias("is_wanted")).union(
        docs.select(col(ID).cast("long"), lit(0))
    )
    counts = tagged_df.groupBy(ID).agg(
        F.sum("is_wanted").alias("copies"), F.sum(1 - col("is_wanted")).alias("present")
    )
    return counts.filter(col("copies") != col("present")).drop("present")
