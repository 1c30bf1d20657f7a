"""Filter a large table by any number of keys, using a broadcast Bloom filter to prune rows before the shuffle."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from scoreloom.operators.joins import skew_safe_join
from scoreloom.runtime import materialize

# Maximum number of 64-bit words in the broadcast Bloom filter. Ten million keys give a 7% false positive rate.
SIEVE_WORDS = 1 << 21


@dataclass(frozen=True)
class Sieve:
    """A single-hash Bloom filter over a set of keys. It allows false positives but no false negatives."""

    words: DataFrame
    key: str

    @classmethod
    def of(cls, keys: DataFrame, key: str) -> "Sieve":
        """Build a Bloom filter from the non-null values of the key column."""
        words_df = (
            keys.dropna(subset=key)
            .groupBy(_word(key).alias("_word"))
            .agg(bit_or(_hash_bitmask(key)).alias("_bits"))
        )
        return cls(words_df, key)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches. The key's type must match the filter's."""
        joined_df = rows.join(
            broadcast(self.words), _word(self.key) == col("_word"), "left"
        )
        might_match = col(self.key).isNotNull() & (
            coalesce("_bits", lit(0)).bitwiseAND(_hash_bitmask(self.key)) != 0
        )
        return joined_df.filter(might_match).drop("_word", "_bits"), joined_df.filter(
            ~might_match
        ).drop("_word", "_bits")


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, key: str, key_source: DataFrame | None = None
) -> DataFrame:
    """Return exactly the rows whose key is in ``keys``, applying a Bloom filter before the semi join.

    Every action on the filtered rows rebroadcasts the filter through the driver. Hot keys are therefore detected on
    the unfiltered rows, or on ``key_source``, a cheaper DataFrame with the same keys.
    """
    distinct_keys_df = materialize(keys.select(key).dropna().distinct())
    candidates_df, _ = Sieve.of(distinct_keys_df, key).split(rows)
    key_source = rows if key_source is None else key_source
    return skew_safe_join(
        candidates_df, distinct_keys_df, key, "left_semi", key_source, sieved=True
    ).select(*rows.columns)


def _word(key: str) -> Column:
    return pmod(shiftright(xxhash64(key), 6), lit(SIEVE_WORDS))


def _hash_bitmask(key: str) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), xxhash64(key).bitwiseAND(63).cast("int")
    )
