"""Stream deduplication that handles any number of duplicates, however late they arrive."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def deduplicate_by_key(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row per key. No watermark bounds late duplicates, so all keys remain in the state store."""
    return deduplicate_within_batches(stream, key).dropDuplicates([key])


def deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key within each Arrow batch of each task.

    Streaming ``dropDuplicates`` has no map-side step, so a burst of retries would otherwise be shuffled to one task.
    """

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), value_set=batch[key]))

    return df.mapInArrow(keep_first_per_key, df.schema)
