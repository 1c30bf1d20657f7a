"""Ledger storage: an initial load of transactions, updated by a feed of new and corrected records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from scoreloom.operators.columns import nullify_non_finite
from scoreloom.operators.joins import skew_safe_join
from scoreloom.operators.sieve import Sieve, filter_by_keys
from scoreloom.runtime import materialize, scratch_scope
from scoreloom.schema import (
    CUSTOMER_ID,
    ROW_ORDER,
    TRANSACTION_ID,
    TRANSACTION_TYPES,
    to_ddl,
)
from scoreloom.sources.stored import StoredTable

DELIVERY, BATCH = "delivery_id", "batch_no"
OPENING, FEED = "ledger", "feed"
_STORED_TYPES = {
    "origin": "string",
    "origin_id": "bigint",
    "version": "int",
    "outdated": "boolean",
} | TRANSACTION_TYPES


@dataclass(frozen=True)
class StoredLedger:
    """A merge-on-read ledger. Upserts write only their deliveries, so cost scales with the feed, not the ledger.

    On read, the delivery with the highest id supersedes all other rows of its transaction, and deliveries without a
    transaction id are treated as inserts. Applying deliveries is idempotent and order-independent. Once the table
    reaches its part limit, deliveries are compacted into the base part. Compaction keeps only the ids of outdated
    rows, to record that they were applied and which customer they belonged to.
    """

    stored: StoredTable

    def open(self, transactions: DataFrame) -> None:
        """Write the initial load, unless the ledger is already initialized."""
        if not self.stored.exists():
            self.stored.replace(
                _to_stored_schema(transactions, OPENING, ROW_ORDER, version=0)
            )

    def version(self) -> int:
        """Return the number of incremental commits since the initial load."""
        return self.stored.version() - 1

    def unapplied(self, deliveries: DataFrame) -> DataFrame:
        """Return unapplied deliveries, deduplicated by id. Stored ids below the minimum incoming id are not read."""
        (min_id,) = deliveries.agg(F.min(DELIVERY)).first()
        applied = self._unresolved().filter(
            (col("origin") == FEED) & (col("origin_id") >= min_id)
        )
        pending = skew_safe_join(
            deliveries,
            applied.select(col("origin_id").alias(DELIVERY)),
            DELIVERY,
            "left_anti",
        )
        row_number = F.row_number().over(Window.partitionBy(DELIVERY).orderBy(DELIVERY))
        return (
            pending.withColumn("_copy", row_number)
            .filter(col("_copy") == 1)
            .drop("_copy")
        )

    def upsert(self, deliveries: DataFrame) -> None:
        """Apply deliveries in one atomic commit. Each id is applied once, regardless of batch or arrival time."""
        self.apply(self.unapplied(deliveries))

    def apply(self, new_deliveries: DataFrame) -> None:
        """Upsert deliveries that have already been filtered by ``unapplied``."""
        incoming = _to_stored_schema(new_deliveries, FEED, DELIVERY, self.version() + 1)
        if self.stored.is_full():
            self._fold(incoming)
        else:
            self.stored.append(incoming)

    def opening(self) -> DataFrame:
        """Return the rows of the initial load. Rows marked outdated during compaction retain only their ids."""
        return self._parts()[0].filter(col("origin") == OPENING)

    def all_rows(self) -> DataFrame:
        """Return every row ever stored, with the ``version`` that added it and its current ``outdated`` flag."""
        return _mark_outdated_rows(*self._parts())

    def read(self) -> DataFrame:
        """Return the current transactions with their ``origin`` ('ledger' or 'feed') and ``origin_id``."""
        return self.all_rows().filter(~col("outdated")).drop("version", "outdated")

    def holders(self) -> DataFrame:
        """Return the customer id of each row in ``all_rows``, skipping the merge-on-read step."""
        return self._unresolved().select(CUSTOMER_ID)

    def affected_customers(self, after_version: int) -> DataFrame:
        """Return current and former customers of transactions delivered after a version. May contain duplicates."""
        df = self._unresolved().select("version", TRANSACTION_ID, CUSTOMER_ID)
        changes = df.filter(col("version") > after_version)
        return changes.union(filter_by_keys(df, changes, TRANSACTION_ID)).select(
            CUSTOMER_ID
        )

    def _fold(self, incoming: DataFrame) -> None:
        base, delta = self._parts()
        payload_columns = TRANSACTION_TYPES.keys() - {TRANSACTION_ID, CUSTOMER_ID}
        mask_exprs = {
            name: when(~col("outdated"), col(name)) for name in payload_columns
        }
        with scratch_scope(self.stored.spark):
            self.stored.replace(
                _mark_outdated_rows(
                    base, delta.union(materialize(incoming))
                ).withColumns(mask_exprs)
            )

    def _unresolved(self) -> DataFrame:
        return DataFrame.union(*self._parts())

    def _parts(self) -> tuple[DataFrame, DataFrame]:
        """Return the base part, which is already merged internally, and the deliveries appended since."""
        base_path, *delta_paths = self.stored.current() or [self.stored.latest()]
        reader = self.stored.spark.read.schema(to_ddl(_STORED_TYPES))
        return reader.parquet(base_path), reader.parquet(*delta_paths)


def _to_stored_schema(
    rows: DataFrame, origin: str, origin_id: str, version: int
) -> DataFrame:
    metadata = {
        "origin": lit(origin),
        "origin_id": col(origin_id),
        "version": lit(version),
    }
    return nullify_non_finite(
        rows.withColumns({**metadata, "outdated": lit(False)}).select(*_STORED_TYPES)
    )


def _mark_outdated_rows(base: DataFrame, delta: DataFrame) -> DataFrame:
    """Flag rows superseded by a delivery. Base rows with no matching delivery are never shuffled.

    Each use of the ``Sieve`` pre-filter goes through the driver, so it is avoided where possible: the base contains
    deliveries only after compaction, and skewed transaction ids are detected on the unfiltered input.
    """
    candidates, unaffected = Sieve.of(delta, TRANSACTION_ID).split(base)
    merge_input = candidates.union(delta)
    is_delivery = col("origin") == FEED
    deliveries = (
        delta if base.filter(is_delivery).isEmpty() else merge_input.filter(is_delivery)
    )
    keyed_deliveries = deliveries.dropna(subset=TRANSACTION_ID)
    latest_ids = materialize(
        keyed_deliveries.groupBy(TRANSACTION_ID).agg(F.max("origin_id").alias("newest"))
    )
    is_outdated = col("newest").isNotNull() & (
        (col("origin") == OPENING) | (col("origin_id") < col("newest"))
    )
    joined = skew_safe_join(
        merge_input,
        latest_ids,
        TRANSACTION_ID,
        key_source=base.union(delta),
        sieved=True,
    )
    return unaffected.union(
        joined.withColumn("outdated", is_outdated).select(*_STORED_TYPES)
    )
