"""Store token ids in raw binary shards with constant-time lookup by document id.

A store is a directory containing:

* ``shard-N.bin``: raw little-endian token ids. Reading the shards in order of N yields documents sorted by id.
* ``index-N.mph``: the index for one bucket of document ids. It holds a minimal perfect hash function followed by one
  entry per document id, with its fingerprint and the shard, offset and length of its tokens.
* ``records``: the same locations as a Parquet table, used for full scans.
* ``manifest.json``: the token dtype, shard start offsets and key count per bucket. It is written last.

A document id's fingerprint is its XXH64 hash, which is collision-free for 64-bit integers, so lookups never return
false positives.
"""

import json
import math
import struct
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64
from tokenizers import Tokenizer

from scoreloom.llm.encoding import Encoder
from scoreloom.llm.files import (
    FileReader,
    open_atomic,
    qualify_path,
    read_file_buffer,
    create_output_folder,
)
from scoreloom.llm.perfect_hash import NOT_FOUND, PerfectHash
from scoreloom.llm.tasks import (
    Batches,
    get_or_create_stage_state,
    map_batches,
    map_records,
)
from scoreloom.llm.texts import ID, TEXT, as_bytes, select_id_and_text
from scoreloom.runtime import read_file, write_file
from scoreloom.schema import quote_identifier

END_ID = 2
KEYS_PER_BUCKET = 1 << 20
# Must match the seed of Spark's xxhash64, which computes the fingerprints for DataFrames.
_FINGERPRINT_SEED = 42
_INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<i8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<u4")]
)
_LOCATION_SCHEMA = "doc_id long, shard int, offset long, n_tokens long"


@dataclass(frozen=True)
class TokenStore:
    """A fully written token store.

    ``shard_starts`` holds each shard's global token offset, and ``bucket_keys`` holds each bucket's key count.
    """

    folder: str
    id_type: str
    shard_starts: list[int]
    bucket_keys: list[int]

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer_path: str,
        *,
        end_id: int = END_ID,
        keys_per_bucket: int = KEYS_PER_BUCKET,
        id_col: str = ID,
        text_col: str = TEXT,
    ) -> "TokenStore":
        """Tokenize each document in full, append ``end_id``, and write a store to a new or empty directory.

        Token ids are stored as uint16 if they all fit, otherwise as uint32. Null or empty text produces only
        ``end_id``. Rows with duplicate document ids are stored contiguously, and lookups return the first. Empty input
        produces an empty store.
        """
        spark = docs.sparkSession
        tokenizer_json = Path(tokenizer_path).read_text("utf-8")
        token_dtype = (
            "<u2"
            if max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
            < 1 << 16
            else "<u4"
        )
        folder = create_output_folder(spark, folder)

        corpus = as_bytes(select_id_and_text(docs, id_col, text_col))
        _write_shards(
            corpus, folder, tokenizer_json, token_dtype, end_id
        ).write.parquet(f"{folder}/records")
        locations_df = spark.read.schema(_LOCATION_SCHEMA).parquet(f"{folder}/records")
        shard_stats = (
            locations_df.groupBy("shard")
            .agg(F.sum("n_tokens").alias("tokens"), count("*").alias("rows"))
            .collect()
        )
        shard_sizes = np.bincount(
            [row.shard for row in shard_stats], [row.tokens for row in shard_stats]
        ).astype(np.int64)

        n_buckets = max(
            1,
            len(shard_stats),
            math.ceil(sum(row.rows for row in shard_stats) / keys_per_bucket),
        )
        store = cls(
            folder,
            token_dtype,
            (np.cumsum(shard_sizes) - shard_sizes).tolist(),
            _write_index(locations_df, folder, n_buckets),
        )
        manifest = {
            name: value for name, value in asdict(store).items() if name != "folder"
        }
        write_file(spark, f"{folder}/manifest.json", json.dumps(manifest).encode())
        return store

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TokenStore":
        """Open an existing store by reading its manifest."""
        return cls(
            qualify_path(spark, folder),
            **json.loads(read_file(spark, f"{folder}/manifest.json")),
        )

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if it is not in the store.

        Takes one index probe and one read. It does not require Spark, so data loaders can call it.
        """
        fingerprints = np.array(
            [xxhash.xxh64_intdigest(struct.pack("<q", doc_id), _FINGERPRINT_SEED)],
            np.uint64,
        )
        _, entries = self._look_up(fingerprints.view(np.int64))
        for _, offset, shard, n_tokens in entries.tolist():
            with FileReader(_shard_path(self.folder, shard), read_ahead=0) as file:
                return self._ids(file, offset, n_tokens)
        return None

    def fetch(self, keys_df: DataFrame, id_col: str = ID) -> DataFrame:
        """Look up document ids in the index and return one row per distinct id found, with the ``scan`` schema."""

        def look_up_locations(batches: Batches) -> Iterator[tuple]:
            for batch in batches:
                is_found, entries = self._look_up(batch["fingerprint"].to_numpy())
                yield batch[ID].to_numpy()[is_found], entries["shard"], entries[
                    "offset"
                ], entries["n_tokens"]

        distinct_ids_df = (
            keys_df.select(col(quote_identifier(id_col)).cast("long").alias(ID))
            .dropna()
            .distinct()
        )
        bucketed_df = distinct_ids_df.select(
            ID, *_bucketing_columns(len(self.bucket_keys))
        ).repartition("bucket")
        return self._read(
            map_batches(
                bucketed_df.sortWithinPartitions("bucket"),
                look_up_locations,
                _LOCATION_SCHEMA,
            )
        )

    def scan(self, spark: SparkSession) -> DataFrame:
        """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids`` for every stored row.

        ``token_ids`` is a binary column of little-endian uint32 values, regardless of the stored dtype.
        """
        return self._read(
            spark.read.schema(_LOCATION_SCHEMA).parquet(f"{self.folder}/records")
        )

    def _look_up(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the fingerprints found in the index, and their index entries."""
        is_found = np.zeros(len(fingerprints), bool)
        entries = np.zeros(len(fingerprints), _INDEX_ENTRY_DTYPE)
        buckets = fingerprints % len(self.bucket_keys)
        for bucket in filter(self.bucket_keys.__getitem__, np.unique(buckets).tolist()):
            index_buffer = read_file_buffer(_index_path(self.folder, bucket))
            positions = np.flatnonzero(buckets == bucket)
            perfect_hash, header_bytes = PerfectHash.from_buffer(index_buffer)
            slots = perfect_hash.numbers(fingerprints[positions])
            entries[positions] = np.frombuffer(
                index_buffer, _INDEX_ENTRY_DTYPE, offset=header_bytes
            )[slots]
            is_found[positions] = (slots != NOT_FOUND) & (
                entries["fingerprint"][positions] == fingerprints[positions]
            )
        return is_found, entries[is_found]

    def _read(self, locations_df: DataFrame) -> DataFrame:
        def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            for shard, shard_rows in groupby(rows, itemgetter(1)):
                with FileReader(_shard_path(self.folder, shard)) as file:
                    for doc_id, _, offset, n_tokens in shard_rows:
                        token_ids = self._ids(file, offset, n_tokens)
                        yield doc_id, self.shard_starts[shard] + offset, len(
                            token_ids
                        ), token_ids.astype("<u4").tobytes()

        # Set the partition count explicitly. Spark would otherwise size tasks by the location rows, which are much
        # smaller than the token data they reference.
        partitioned_df = locations_df.repartition(
            max(len(self.shard_starts), 1), "shard"
        )
        sorted_df = partitioned_df.sortWithinPartitions("shard", "offset")
        return map_records(
            sorted_df,
            read_partition,
            "doc_id long, start long, n_tokens long, token_ids binary",
        )

    def _ids(self, file: FileReader, offset: int, n_tokens: int) -> np.ndarray:
        bytes_per_token = np.dtype(self.id_type).itemsize
        return np.frombuffer(
            file.read(offset * bytes_per_token, n_tokens * bytes_per_token),
            self.id_type,
            n_tokens,
        )


def _write_shards(
    corpus: DataFrame, folder: str, tokenizer_json: str, token_dtype: str, end_id: int
) -> DataFrame:
    """Write one shard per range partition of document ids and return the locations. Task retries are idempotent."""
    tokenizer_broadcast = corpus.sparkSession.sparkContext.broadcast(tokenizer_json)

    def write_partition(batches: Batches) -> Iterator[tuple]:
        if (first_batch := next(batches, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        encoder = get_or_create_stage_state(lambda: Encoder(tokenizer_broadcast.value))
        with open_atomic(_shard_path(folder, shard)) as file:
            for batch in chain([first_batch], batches):
                token_ids, end_offsets = encoder.encode(batch[TEXT].to_pylist())
                file.write(
                    np.insert(
                        token_ids.astype(token_dtype), end_offsets, end_id
                    ).tobytes()
                )
                lengths = np.diff(end_offsets, prepend=0) + 1
                yield batch[ID], np.full(
                    len(lengths), shard
                ), tokens_written + np.cumsum(lengths) - lengths, lengths
                tokens_written += lengths.sum()

    return map_batches(
        corpus.repartitionByRange(ID).sortWithinPartitions(ID, TEXT),
        write_partition,
        _LOCATION_SCHEMA,
    )


def _write_index(locations_df: DataFrame, folder: str, n_buckets: int) -> list[int]:
    """Write each bucket's index file and return the key counts. Hash bucketing keeps buckets small and balanced."""

    def write_bucket(bucket_table: pa.Table) -> pa.Table:
        bucket = bucket_table["bucket"][0].as_py()
        fingerprints = bucket_table["fingerprint"].to_numpy()
        perfect_hash = PerfectHash.build(fingerprints)
        entries = np.zeros(len(fingerprints), _INDEX_ENTRY_DTYPE)
        slots = perfect_hash.numbers(fingerprints)
        for field in _INDEX_ENTRY_DTYPE.names:
            entries[field][slots] = bucket_table[field].to_numpy()
        with open_atomic(_index_path(folder, bucket)) as file:
            file.write(perfect_hash.to_bytes() + entries.tobytes())
        return pa.table({"bucket": [bucket], "keys": [len(entries)]})

    first_locations_df = locations_df.groupBy(ID).agg(
        F.min(F.struct("shard", "offset", "n_tokens")).alias("location")
    )
    bucketed_df = first_locations_df.select(
        "location.*", *_bucketing_columns(n_buckets)
    )
    key_counts = dict(
        bucketed_df.groupBy("bucket")
        .applyInArrow(write_bucket, "bucket long, keys long")
        .collect()
    )
    return [key_counts.get(bucket, 0) for bucket in range(n_buckets)]


def _bucketing_columns(n_buckets: int) -> list[Column]:
    return [
        xxhash64(ID).alias("fingerprint"),
        pmod(xxhash64(ID), lit(n_buckets)).alias("bucket"),
    ]


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:07d}.bin"


def _index_path(folder: str, bucket: int) -> str:
    return f"{folder}/index-{bucket:07d}.mph"
