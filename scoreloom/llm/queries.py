"""Report queries that run each corpus operator with its production settings on a directory of input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    crc32,
    lower,
    lpad,
    sha2,
    size,
)

from scoreloom.llm import warc
from scoreloom.llm.decontamination import find_contamination
from scoreloom.llm.exact_dedup import ExtendibleHashIndex
from scoreloom.llm.license_templates import BASE_PHRASES, TEMPLATES
from scoreloom.llm.licenses import scan_licenses
from scoreloom.llm.mixing import MixTarget, mix_sources
from scoreloom.llm.positional_index import PositionalIndex
from scoreloom.llm.simhash import find_near_duplicates
from scoreloom.llm.substring_dedup import remove_duplicate_substrings
from scoreloom.llm.tables import (
    BYTE_BPE_FILE,
    WORD_PIECE_FILE,
    read_table,
    resolve_tokenizer_path,
)
from scoreloom.llm.texts import ID
from scoreloom.llm.token_store import TokenStore
from scoreloom.llm.toxicity import CATEGORY_SEEDS, ClassifierChain
from scoreloom.llm.word_pieces import Vocabulary, count_tokens
from scoreloom.runtime import keep_only_result, materialize, create_temp_folder

# Match the corpus token count and balance the sources as evenly as possible, repeating at most 25% of any source.
TRAINING_MIX = MixTarget(max_epochs=1.25)


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document draw in a source-balanced training mix."""
    return mix_sources(read_table(spark, data_dir, "documents"), TRAINING_MIX).draws


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC (duplicate payloads as revisits) and read their metadata with the fault-tolerant reader."""
    archive_dir = create_temp_folder(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = warc.resolve_revisits(
        materialize(warc.read_archives(spark, archive_dir, payloads=False))
    )
    page_id = warc.parse_page_id("record_id").alias("page_id")
    refers_to = warc.parse_page_id("refers_to").alias("refers_to")
    return records.select(
        page_id, "payload_bytes", "payload_digest", "record_type", refers_to
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, greedy word-piece tokens and unknown words in each document."""
    vocabulary = Vocabulary.load(resolve_tokenizer_path(WORD_PIECE_FILE, tokenizer_dir))
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy to keep: the one with the largest id and the same text, ignoring ASCII case."""
    index = ExtendibleHashIndex.build(
        read_table(spark, data_dir, "documents"),
        create_temp_folder(spark, "hash-index"),
    )
    return index.entries().select(ID, "keep_id", "group_size", "kept", "text_sha256")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items match."""

    def build_report() -> DataFrame:
        index = PositionalIndex.build(
            read_table(spark, data_dir, "documents"),
            create_temp_folder(spark, "postings"),
        )
        contamination = find_contamination(
            index, read_table(spark, data_dir, "benchmark")
        )
        n_items = size("items").cast("long").alias("n_items")
        digest = sha2(
            _join_sorted_distinct(col("items").cast("array<string>")), 256
        ).alias("items_sha256")
        return contamination.select(
            ID, "n_words", "n_hit", n_items, digest, "contaminated"
        )

    return keep_only_result(spark, build_report)


def token_shards(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as token ids, then fetch each by id and return its offset, length and checksum."""
    docs = read_table(spark, data_dir, "documents")
    store_dir = create_temp_folder(spark, "tokens")
    TokenStore.write(
        docs, store_dir, resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)
    )
    fetched = TokenStore.open(spark, store_dir).fetch(docs)
    return fetched.select(
        ID, "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-grams and return each document's removed word count and remaining text digest."""
    deduplicated = remove_duplicate_substrings(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        ID, "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses and best match score, plus where it matches the three base phrases."""
    base_matches = F.filter(
        "matches",
        lambda match: match["template"].isin(list(map(TEMPLATES.index, BASE_PHRASES))),
    )
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents"), TEMPLATES
    ).withColumn("base", base_matches)
    return scanned.select(
        ID,
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").cast("long").alias("first_word"),
        array_max("base.start").cast("long").alias("last_word"),
        _join_sorted_distinct(col("base.label")).alias("base_labels"),
        _join_sorted_distinct(col("labels")).alias("labels"),
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a classifier chain on the labels and return each document's toxicity probabilities and overall prediction."""
    docs = read_table(spark, data_dir, "documents")
    return ClassifierChain.fit(
        docs, read_table(spark, data_dir, "labels"), seeds=CATEGORY_SEEDS
    ).predict(docs)


def _join_sorted_distinct(values: Column) -> Column:
    return array_join(array_sort(array_distinct(values)), ",")
