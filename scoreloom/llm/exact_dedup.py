"""Exact deduplication using an extendible hash index on shared storage, implemented with DataFrame operations only.

Each text is keyed by a 62-bit hash. The leading ``depth`` bits of the key select a directory slot, which points to a
bucket. An overflowing bucket is split on the next bit, and the directory doubles whenever a bucket's local depth
exceeds the global depth. Each bucket is therefore a key range processed by one task. Hashes are used only for routing:
the task compares texts with the same key byte for byte and assigns distinct texts distinct collision chain positions.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    expr,
    lag,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from scoreloom.llm.spread import skew_join
from scoreloom.llm.texts import ID, TEXT, ascii_lower, select_id_and_text
from scoreloom.operators.sieve import filter_by_keys
from scoreloom.runtime import materialize, scratch_scope, shuffle_partitions

KEY_BITS = 62
BUCKET_BYTES = 1 << 18
# Caps the broadcast directory at about a million slots. Buckets at this depth grow instead of splitting.
MAX_DEPTH = 20
ROW_OVERHEAD_BYTES = 64

_ENTRY_COLUMNS = [
    "bucket",
    "key",
    "chain",
    ID,
    "keep_id",
    "group_size",
    "kept",
    "text_sha256",
    "load",
]


@dataclass(frozen=True)
class ExtendibleHashIndex:
    """An index stored in a folder as a slot ``directory`` and ``buckets`` of entries that reference documents by id."""

    spark: SparkSession
    folder: str

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str,
        *,
        bucket_bytes: int = BUCKET_BYTES,
        hash_bits: int = KEY_BITS,
        id_col: str = ID,
        text_col: str = TEXT,
    ) -> "ExtendibleHashIndex":
        """Index full texts, treating them as duplicates if they are identical after ASCII lowercasing.

        Each duplicate group keeps the document with the largest id. Null is treated as empty text. Duplicate rows all
        count towards the group size, but only one is kept. Empty input produces an empty index. Reducing
        ``hash_bits`` lengthens the collision chains without changing the groups.
        """
        index = cls(docs.sparkSession, folder)
        with scratch_scope(index.spark):
            keyed = _with_hash_keys(docs, hash_bits, id_col, text_col)
            loads = materialize(_aggregate_key_loads(keyed))
            index._write_directory(loads, bucket_bytes, hash_bits)
            index._settle(keyed, loads).select(_ENTRY_COLUMNS).write.parquet(
                f"{folder}/buckets"
            )
        return index

    def extend(
        self,
        new_docs: DataFrame,
        docs: DataFrame,
        folder: str,
        id_col: str = ID,
        text_col: str = TEXT,
    ) -> "ExtendibleHashIndex":
        """Write an updated index to a new folder, equivalent to ``build`` on the indexed ``docs`` plus ``new_docs``.

        Overflowing buckets are split. Only the new texts and one copy of each indexed text with a matching key are
        shuffled. ``docs`` only needs to contain the kept rows; ``ValueError`` is raised if one with a matching key is
        missing. Re-adding a row counts it again. The current index remains readable and unchanged.
        """
        settings = self.directory().first()
        extended = replace(self, folder=folder)
        with scratch_scope(self.spark):
            new_keyed = _with_hash_keys(new_docs, settings.hash_bits, id_col, text_col)
            new_loads = materialize(new_keyed.select("key", "load"))
            all_loads = self.entries().select("key", "load").union(new_loads)
            extended._write_directory(
                all_loads, settings.bucket_bytes, settings.hash_bits
            )

            matched = self._stored_texts(new_loads, docs, id_col, text_col)
            loads = materialize(
                _aggregate_key_loads(matched.select("key", "load").union(new_loads))
            )
            delta = materialize(
                extended._settle(
                    new_keyed.unionByName(matched, allowMissingColumns=True), loads
                )
            )
            updated = extended._with_bucket(
                _update_entries(
                    self.entries().drop("bucket"), delta.dropna(subset="link")
                )
            )
            entries = updated.select(_ENTRY_COLUMNS).union(
                delta.filter(col("link").isNull()).select(_ENTRY_COLUMNS)
            )
            entries.write.parquet(f"{folder}/buckets")
        return extended

    def directory(self) -> DataFrame:
        """Return all ``2 ** depth`` slots, each with its ``bucket`` (identified by its first key) and local depth."""
        return self.spark.read.parquet(f"{self.folder}/directory")

    def entries(self) -> DataFrame:
        """Return one row per indexed document.

        ``bucket``, ``key`` and ``chain`` locate the text in the index. ``keep_id`` is the document kept for its
        duplicate group, ``group_size`` is the group's row count, and ``kept`` marks the retained row. ``text_sha256``
        is the digest of the lowercased text, and ``load`` is the row's contribution to its bucket's size in bytes.
        """
        return self.spark.read.parquet(f"{self.folder}/buckets")

    def find(
        self, probes: DataFrame, docs: DataFrame, id_col: str = ID, text_col: str = TEXT
    ) -> DataFrame:
        """Return the ``doc_id`` and matching ``keep_id`` of each probe whose text is in the indexed ``docs``."""
        queries = _with_hash_keys(
            probes, self.directory().first()["hash_bits"], id_col, text_col
        )
        stored = self._stored_texts(queries, docs, id_col, text_col)
        stored = stored.select(
            "key", col(ID).alias("keep_id"), col(TEXT).alias("stored")
        )
        return (
            skew_join(queries, stored, "key", ID)
            .filter(col(TEXT) == col("stored"))
            .select(ID, "keep_id")
        )

    def _stored_texts(
        self, keys: DataFrame, docs: DataFrame, id_col: str, text_col: str
    ) -> DataFrame:
        """Fetch the kept texts matching ``keys``, with their chain location (``link``) and group size (``rows``)."""
        kept_entries = materialize(
            filter_by_keys(self.entries().filter("kept"), keys, "key")
        )
        texts = filter_by_keys(
            select_id_and_text(docs, id_col, text_col), kept_entries, ID
        )
        texts = (
            texts.withColumn(TEXT, ascii_lower(col(TEXT)))
            .distinct()
            .withColumn("text_sha256", sha2(TEXT, 256))
        )
        matched = texts.join(kept_entries, [ID, "text_sha256"])
        matched = materialize(
            matched.select(
                ID, TEXT, "key", "load", _link_key(), col("group_size").alias("rows")
            )
        )
        if missing := kept_entries.count() - matched.count():
            raise ValueError(f"{missing} indexed documents are missing or have changed")
        return matched

    def _write_directory(
        self, loads: DataFrame, bucket_bytes: int, hash_bits: int
    ) -> None:
        depth_limit = min(
            MAX_DEPTH, (_total_load(loads) // bucket_bytes).bit_length() + 3
        )
        settings = {"hash_bits": lit(hash_bits), "bucket_bytes": lit(bucket_bytes)}
        directory = _build_bucket_directory(
            loads, bucket_bytes, depth_limit
        ).withColumns(settings)
        directory.coalesce(1).write.parquet(f"{self.folder}/directory")

    def _settle(self, keyed: DataFrame, loads: DataFrame) -> DataFrame:
        """Shuffle the texts by bucket, deduplicate them and return their index entries."""
        # Salt keys that exceed a quarter of a task's share into lanes; there are at most four such keys per task.
        lane_bytes = _total_load(loads) // (4 * shuffle_partitions(self.spark)) + 1
        num_lanes = least(ceil(col("load") / lane_bytes), col("copies")).alias("lanes")
        hot_keys = loads.select("key", num_lanes).filter(col("lanes") > 1)
        bucketed = self._with_bucket(keyed).join(broadcast(hot_keys), "key", "left")
        salted = bucketed.withColumn("lane", pmod(xxhash64(ID), col("lanes"))).drop(
            "lanes"
        )
        return _merge_lanes(materialize(_deduplicate_lanes(salted)))

    def _with_bucket(self, keyed: DataFrame) -> DataFrame:
        directory = self.directory()
        with_slot = keyed.withColumn(
            "slot", shiftright("key", KEY_BITS - directory.first()["depth"])
        )
        return with_slot.join(
            broadcast(directory.select("slot", "bucket")), "slot", "left"
        ).drop("slot")


def _with_hash_keys(
    docs: DataFrame, hash_bits: int, id_col: str, text_col: str
) -> DataFrame:
    lowercased = select_id_and_text(docs, id_col, text_col).withColumn(
        TEXT, ascii_lower(col(TEXT))
    )
    key = shiftleft(
        shiftrightunsigned(xxhash64(TEXT), 64 - hash_bits), KEY_BITS - hash_bits
    )
    load = octet_length(TEXT).cast("long") + ROW_OVERHEAD_BYTES
    return lowercased.withColumns(
        {"key": key, "load": load, "rows": lit(1).cast("long")}
    )


def _aggregate_key_loads(keyed: DataFrame) -> DataFrame:
    return keyed.groupBy("key").agg(
        F.sum("load").alias("load"), count("*").alias("copies")
    )


def _total_load(loads: DataFrame) -> int:
    return loads.agg(F.sum("load")).first()[0] or 0


def _link_key() -> Column:
    return struct("key", "chain").alias("link")


def _update_entries(entries: DataFrame, updates: DataFrame) -> DataFrame:
    """Propagate the update for each kept text to all entries that share its previous ``link``."""
    shared_cols = ["chain", "keep_id", "group_size"]
    changes = materialize(
        updates.select("link", struct(*shared_cols, "kept").alias("now"))
    )
    joined = skew_join(entries.select("*", _link_key()), changes, "link", ID, "left")
    joined = joined.withColumn("kept", col("kept") & coalesce("now.kept", lit(True)))
    return joined.withColumns(
        {name: coalesce(f"now.{name}", name) for name in shared_cols}
    )


def _build_bucket_directory(
    loads: DataFrame, bucket_bytes: int, depth_limit: int
) -> DataFrame:
    """Build the directory for all depths at once, equivalent to splitting overflowing buckets one at a time."""
    cells = loads.groupBy(shiftright("key", KEY_BITS - depth_limit).alias("cell")).agg(
        F.sum("load").alias("load")
    )
    by_depth = cells.withColumn(
        "local_depth", explode(sequence(lit(0), lit(depth_limit - 1)))
    )
    splits = (
        by_depth.groupBy(
            "local_depth",
            expr(f"shiftright(cell, {depth_limit} - local_depth)").alias("prefix"),
        )
        .agg(F.sum("load").alias("load"))
        .filter(col("load") > bucket_bytes)
    )
    splits = materialize(splits.drop("load").coalesce(1))
    children = splits.select(
        col("local_depth") + 1, explode(array(col("prefix") * 2, col("prefix") * 2 + 1))
    )
    root_bucket = loads.sparkSession.range(1).select(
        lit(0).alias("local_depth"), col("id").alias("prefix")
    )
    buckets = root_bucket.union(children).join(
        splits, ["local_depth", "prefix"], "left_anti"
    )

    depth = splits.agg(F.max("local_depth") + 1).first()[0] or 0

    def pad_prefix(prefix: str, bits: int) -> Column:
        return expr(f"shiftleft({prefix}, {bits} - local_depth)")

    return buckets.select(
        explode(
            sequence(pad_prefix("prefix", depth), pad_prefix("prefix + 1", depth) - 1)
        ).alias("slot"),
        pad_prefix("prefix", KEY_BITS).alias("bucket"),
        "local_depth",
        lit(depth).alias("depth"),
    )


def _deduplicate_lanes(salted: DataFrame) -> DataFrame:
    """Mark duplicates by key and text within each bucket and lane. Only kept rows of hot keys retain their text."""
    partition_cols = ["bucket", "lane", "key"]
    key_window = Window.partitionBy(partition_cols).orderBy(TEXT, desc(ID))
    group_window = Window.partitionBy(*partition_cols, "chain")
    return (
        salted.repartition("bucket", "lane")
        .withColumn("kept", ~col(TEXT).eqNullSafe(lag(TEXT).over(key_window)))
        .withColumn(
            "chain",
            count_if("kept").over(key_window.rowsBetween(Window.unboundedPreceding, 0))
            - 1,
        )
        .withColumn("text_sha256", sha2(TEXT, 256))
        .withColumn(TEXT, when(col("kept") & col("lane").isNotNull(), col(TEXT)))
        .withColumns(
            {
                "keep_id": F.max(ID).over(group_window),
                "group_size": F.sum("rows").over(group_window),
            }
        )
        .drop("rows")
    )


def _merge_lanes(lane_entries: DataFrame) -> DataFrame:
    """Merge the partial results of salted hot keys by comparing one copy of each text per lane."""
    columns = lane_entries.drop(TEXT, "lane").columns
    hot_entries = lane_entries.filter(col("lane").isNotNull()).withColumnRenamed(
        "chain", "lane_chain"
    )
    window = Window.partitionBy("key", "chain")
    merged = (
        hot_entries.filter("kept")
        .withColumn(
            "chain", dense_rank().over(Window.partitionBy("key").orderBy(TEXT)) - 1
        )
        .withColumns(
            {
                "keep_id": F.max("keep_id").over(window),
                "group_size": F.sum("group_size").over(window),
            }
        )
        .select("key", "lane", "lane_chain", "chain", "keep_id", "group_size")
    )
    resolved = hot_entries.drop("keep_id", "group_size").join(
        merged, ["key", "lane", "lane_chain"]
    )
    resolved = resolved.withColumn("kept", col("kept") & (col(ID) == col("keep_id")))
    return (
        lane_entries.filter(col("lane").isNull())
        .select(columns)
        .union(resolved.select(columns))
    )
