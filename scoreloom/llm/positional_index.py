"""A positional inverted index with phrase and proximity search, implemented with DataFrame operations only.

The index is sharded by document: each task sorts the postings of its own documents by term. This shuffles only the
texts, not their much larger postings, and spreads the posting lists of frequent words across all shards.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    explode,
    get,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from scoreloom.llm.texts import (
    ID,
    TEXT,
    alphanumeric_words,
    select_id_and_text,
    evaluate_once,
)
from scoreloom.operators.sieve import Sieve
from scoreloom.runtime import materialize, shuffle_partitions

RAREST_POSTING_LISTS = 2
# Sorting postings takes about ten times the memory of the source text, so split the work across more tasks.
SHARDS_PER_PARTITION = 4
# Phrases are searched in blocks of about this many words to bound the size of every broadcast.
BLOCK_WORDS = 4_000_000


@dataclass(frozen=True)
class PositionalIndex:
    """The ``postings`` (``term``, ``doc_id``, ``position``) of every word in a ``corpus``. A term is a word's hash."""

    corpus: DataFrame
    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, folder: str, id_col: str = ID, text_col: str = TEXT
    ) -> "PositionalIndex":
        """Write postings for all ``alphanumeric_words``. A text with no words gets one posting with a null position."""
        words = posexplode_outer(alphanumeric_words(col(TEXT))).alias(
            "position", "word"
        )
        num_shards = SHARDS_PER_PARTITION * shuffle_partitions(docs.sparkSession)
        occurrences = (
            select_id_and_text(docs, id_col, text_col)
            .repartition(num_shards, ID)
            .select(ID, words)
        )
        postings = occurrences.select(xxhash64("word").alias("term"), ID, "position")
        postings.sortWithinPartitions("term").write.parquet(f"{folder}/postings")
        return cls.open(docs, folder, id_col, text_col)

    @classmethod
    def open(
        cls, docs: DataFrame, folder: str, id_col: str = ID, text_col: str = TEXT
    ) -> "PositionalIndex":
        """Open an index previously built from ``docs``."""
        return cls(
            select_id_and_text(docs, id_col, text_col),
            docs.sparkSession.read.parquet(f"{folder}/postings"),
        )

    def document_lengths(self) -> DataFrame:
        """Return the word count (``n_words``) for each ``doc_id``."""
        length = coalesce(F.max("position") + 1, lit(0)).cast("long")
        return self.postings.groupBy(ID).agg(length.alias("n_words"))

    def search(
        self,
        phrases: DataFrame,
        slop: int = 0,
        num_lists: int = RAREST_POSTING_LISTS,
        block_words: int = BLOCK_WORDS,
    ) -> DataFrame:
        """Find all occurrences of each phrase's ``words``, returning ``words``, ``doc_id``, ``start`` and ``end``.

        The words must appear in order, with at most ``slop`` intervening words in total. Only the shortest match is
        returned for each start; ``end`` is exclusive. The posting lists of a phrase's ``num_lists`` rarest words are
        shifted by their offsets and intersected. Candidates are then verified against the document, so matches are
        exact. Phrases are deduplicated, and null or empty ones match nothing.
        """
        if slop < 0 or num_lists < 1:
            raise ValueError(
                "slop cannot be negative, and at least one list must be read"
            )
        queries = phrases.filter(size("words") > 0).select(
            xxhash64("words").alias("phrase"), "words"
        )
        queries = materialize(queries.distinct())
        num_blocks = math.ceil(
            (queries.agg(F.sum(size("words"))).first()[0] or 1) / block_words
        )
        query_blocks = (
            queries.filter(pmod("phrase", lit(num_blocks)) == block)
            for block in range(num_blocks)
        )
        matches = (
            self._confirm(self._intersect(block, slop, num_lists), block, slop)
            for block in query_blocks
        )
        return reduce(DataFrame.union, matches)

    def _rarest_terms(self, phrases: DataFrame, num_lists: int) -> DataFrame:
        """Return each phrase's ``length`` and rarest ``terms``, dropping phrases with a word not in the corpus."""
        terms = phrases.select(
            "phrase", posexplode(transform("words", lambda word: xxhash64(word)))
        )
        terms = terms.toDF("phrase", "offset", "term")
        term_postings = self.postings.join(
            broadcast(terms.select("term").distinct()), "term", "left_semi"
        )
        term_counts = terms.join(
            broadcast(term_postings.groupBy("term").count()), "term", "left"
        ).fillna(0, "count")
        ranked = term_counts.groupBy("phrase").agg(
            count("*").cast("int").alias("length"),
            F.slice(
                array_sort(collect_list(struct("count", "offset", "term"))),
                1,
                num_lists,
            ).alias("terms"),
        )
        return materialize(ranked.filter(col("terms")[0]["count"] > 0))

    def _intersect(self, phrases: DataFrame, slop: int, num_lists: int) -> DataFrame:
        """Intersect the posting lists of each phrase's rarest terms to find candidate start positions."""
        plans = self._rarest_terms(phrases, num_lists)

        def nth_rarest(rank: int) -> Column:
            return element_at("terms", least(size("terms"), lit(rank + 1)))

        def expand_positions(postings: DataFrame) -> DataFrame:
            """Expand each posting to the positions it would have with up to ``slop`` preceding words removed."""
            positions = explode(sequence(col("position") - slop, col("position")))
            return postings.withColumn("position", positions) if slop else postings

        cols = {
            f"{field}_{rank}": nth_rarest(rank)[field]
            for rank in range(num_lists)
            for field in ("term", "offset")
        }
        plans = plans.withColumns(cols).drop("terms")
        starts = expand_positions(
            self.postings.join(broadcast(plans), col("term") == col("term_0"))
        )
        starts = starts.withColumn("start", col("position") - col("offset_0")).filter(
            col("start") >= 0
        )
        for rank in range(1, num_lists):
            term = col(f"term_{rank}")
            position = col("start") + col(f"offset_{rank}")
            term_postings = self.postings.join(
                broadcast(plans.select(term.alias("term"))), "term", "left_semi"
            )
            starts = starts.withColumns({"term": term, "position": position})
            starts = starts.join(
                expand_positions(term_postings), [ID, "position", "term"], "left_semi"
            )
        return starts.select(ID, "start", "phrase", "length")

    def _confirm(self, starts: DataFrame, phrases: DataFrame, slop: int) -> DataFrame:
        spans = materialize(
            starts.groupBy(ID).agg(
                collect_set(struct("start", "phrase", "length")).alias("spots")
            )
        )

        def slice_spans(words: Column) -> Column:
            return transform(
                "spots",
                lambda span: span.withField(
                    "found", F.slice(words, span["start"] + 1, span["length"] + slop)
                ),
            )

        def advance_match(state: Column, word: Column) -> Column:
            matched = state["matched"] + (word == get("words", state["matched"])).cast(
                "int"
            )
            next_state = struct(
                matched.alias("matched"), (state["used"] + 1).alias("used")
            )
            return when(state["matched"] < size("words"), next_state).otherwise(state)

        texts, _ = Sieve.of(spans, ID).split(self.corpus)
        slices = texts.join(spans, ID).select(
            ID, inline(evaluate_once(alphanumeric_words(col(TEXT)), slice_spans))
        )
        final_state = aggregate(
            "found",
            struct(lit(0).alias("matched"), lit(0).alias("used")),
            advance_match,
        )
        return (
            slices.join(broadcast(phrases), "phrase")
            .filter(
                (get("found", 0) == get("words", 0))
                & (final_state["matched"] == size("words"))
            )
            .select(
                "words", ID, "start", (col("start") + final_state["used"]).alias("end")
            )
        )
