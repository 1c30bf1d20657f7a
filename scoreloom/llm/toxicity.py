"""Toxicity scoring with a classifier chain.

The chain has one logistic regression model per label. Each model's features are the document's terms and the predicted
probabilities of the preceding labels. Training uses out-of-fold probabilities, so later models learn how reliable the
earlier ones are on unseen text.

Terms are whole words and word prefixes, so one stem matches all its inflections. Each term's feature value is
``log(1 + density)`` over the full text, so neither an isolated word nor document length alone makes a document toxic.
Terms with higher log-odds ratios are regularized less, as in Wang and Manning, "Baselines and Bigrams" (2012), which
limits the weight of terms that appear in toxic text only by chance.
"""

import json
import re
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    concat,
    desc,
    element_at,
    explode,
    forall,
    lit,
    log,
    pmod,
    split,
    struct,
    substring,
    when,
    xxhash64,
)

from scoreloom.llm.logistic import SparseRows, fit_logistic, sigmoid
from scoreloom.llm.memo import WordCache
from scoreloom.llm.tasks import map_records
from scoreloom.llm.texts import ID, TEXT, as_bytes, select_id_and_text, iter_word_chunks
from scoreloom.runtime import SEED, materialize, read_file, scratch_scope, write_file
from scoreloom.schema import quote_identifier

TOXIC = "toxic"
THRESHOLD = 0.5
STEM_LENGTHS = range(4, 9)
WORD_END = "$"
# Density is the term count per DENSITY_WORDS words, smoothed by adding PADDING_WORDS to the document length.
DENSITY_WORDS, PADDING_WORDS = 400, 40
WORD_CACHE_SIZE = 1 << 18

# Seed words used to categorize text already labelled toxic, for datasets without category labels.
CATEGORY_SEEDS = {
    "insult": ("clown", "dumb", "fool", "idiot", "imbecile", "moron", "stupid"),
    "contempt": ("failure", "loser", "pathetic", "useless", "worthless"),
    "degradation": ("disgusting", "filth", "garbage", "scum", "trash", "vermin"),
}

_WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class ChainSettings:
    """Training settings for a classifier chain.

    Up to ``max_rows`` labelled documents are sampled by seeded hash. Term selection and vectorization run in Spark;
    only the sparse feature matrix, at most ``max_rows`` by ``max_terms``, is collected for the solver.
    """

    max_rows: int = 20_000
    max_terms: int = 512
    min_term_count: int = 3
    folds: int = 3
    penalty: float = 0.01
    seed: int = SEED


class LabelModel(NamedTuple):
    """The logistic model for one label. ``weights`` covers the terms, then the preceding labels' probabilities."""

    label: str
    intercept: float
    weights: Sequence[float]


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted classifier chain whose last model makes the final prediction."""

    terms: tuple[str, ...]
    links: tuple[LabelModel, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels_df: DataFrame,
        label_cols: Sequence[str] = (TOXIC,),
        *,
        seeds: Mapping[str, Sequence[str]] | None = None,
        settings: ChainSettings | None = None,
        id_col: str = ID,
        text_col: str = TEXT,
    ) -> "ClassifierChain":
        """Fit one model per binary column in ``label_cols``, in the given order.

        Each category in ``seeds`` adds a model at the start of the chain. Its label is positive when the last label is
        positive and the text contains one of the category's seed words. Rows with a null label are excluded from
        training. Texts are deduplicated, with conflicting labels resolved to 1. A label with a single class or no rows
        produces a constant prediction below or above 0.5.
        """
        settings = settings or ChainSettings()
        seeds = seeds or {}
        if settings.folds < 2 or not label_cols:
            raise ValueError("A chain needs at least one label and two folds")
        label_names = [*seeds, *label_cols]
        with scratch_scope(docs.sparkSession):
            complete_labels_df = _select_complete_labels(labels_df, label_cols, id_col)
            sample_df = materialize(
                _sample_labelled_documents(
                    select_id_and_text(docs, id_col, text_col),
                    complete_labels_df,
                    seeds,
                    settings,
                )
            )
            terms, log_odds_ratios = _select_discriminative_terms(
                sample_df, len(label_names), settings
            )
            features, label_matrix, folds = _collect_training_data(
                sample_df, terms, len(label_names)
            )

        scales = np.append(
            (log_odds_ratios / log_odds_ratios.max(initial=0.0)) ** 2,
            np.ones(len(label_names)),
        )
        features = features._replace(value=features.value * scales[features.column])
        models = []
        for name, targets in zip(label_names, label_matrix.T, strict=True):
            intercept, weights = fit_logistic(
                features, targets, np.ones(len(targets), bool), settings.penalty
            )
            models.append(
                LabelModel(name, intercept, (weights * scales[: len(weights)]).tolist())
            )
            if len(models) < len(label_names):
                features = features.with_column(
                    out_of_fold_probabilities(
                        features, targets, folds, settings.penalty
                    )
                )
        return cls(terms, tuple(models))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClassifierChain":
        """Load a chain written by ``save``."""
        terms, models = json.loads(read_file(spark, path))
        return cls(tuple(terms), tuple(LabelModel(*model) for model in models))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the chain as one JSON file."""
        write_file(spark, path, json.dumps([self.terms, self.links]).encode())

    def predict(
        self,
        docs: DataFrame,
        *,
        threshold: float = THRESHOLD,
        id_col: str = ID,
        text_col: str = TEXT,
    ) -> DataFrame:
        """Return ``doc_id``, one ``<label>_probability`` column per label, and ``is_toxic`` for every row.

        ``is_toxic`` is true when the last label's probability exceeds ``threshold``. Texts are scored in full, in one
        pass without a shuffle. Null and empty texts have no terms, so the intercepts determine their scores. Duplicate
        rows are preserved, and empty input returns no rows.
        """

        def score_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            models = [
                (model.intercept, np.array(model.weights)) for model in self.links
            ]
            vectorize = _build_term_vectorizer(self.terms)
            for doc_id, text in rows:
                features = np.append(vectorize(text), np.zeros(len(models)))
                for intercept, weights in models:
                    features[len(weights)] = sigmoid(
                        intercept + features[: len(weights)] @ weights
                    )
                yield doc_id, *features[len(self.terms) :].tolist()

        probability_cols = [
            quote_identifier(f"{model.label}_probability") for model in self.links
        ]
        schema = ", ".join(
            ["doc_id long", *(f"{column} double" for column in probability_cols)]
        )
        scores_df = map_records(
            as_bytes(select_id_and_text(docs, id_col, text_col)),
            score_partition,
            schema,
        )
        return scores_df.withColumn("is_toxic", col(probability_cols[-1]) > threshold)


def out_of_fold_probabilities(
    features: SparseRows, labels: np.ndarray, folds: np.ndarray, penalty: float
) -> np.ndarray:
    """Predict each row's positive-class probability using a model fitted with that row's fold held out."""
    probabilities = np.zeros(len(labels))
    for fold in np.unique(folds):
        intercept, weights = fit_logistic(features, labels, folds != fold, penalty)
        probabilities[folds == fold] = sigmoid(intercept + features.times(weights))[
            folds == fold
        ]
    return probabilities


def _select_complete_labels(
    labels_df: DataFrame, label_cols: Sequence[str], id_col: str
) -> DataFrame:
    label_exprs = [
        F.max((col(quote_identifier(name)).cast("int") > 0).cast("int"))
        for name in label_cols
    ]
    doc_labels_df = labels_df.groupBy(
        col(quote_identifier(id_col)).cast("long").alias(ID)
    ).agg(array(*label_exprs).alias("labels"))
    return doc_labels_df.filter(forall("labels", lambda label: label.isNotNull()))


def _sample_labelled_documents(
    corpus: DataFrame,
    labels_df: DataFrame,
    seeds: Mapping[str, Sequence[str]],
    settings: ChainSettings,
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents and return ``text``, ``labels`` and ``fold`` per distinct text."""
    matched_labels_df = labels_df.join(corpus.select(ID), ID, "left_semi")
    sampled_labels_df = materialize(
        matched_labels_df.orderBy(xxhash64(lit(settings.seed), ID), ID).limit(
            settings.max_rows
        )
    )
    deduplicated_df = (
        corpus.join(broadcast(sampled_labels_df), ID)
        .groupBy(TEXT)
        .agg(F.max("labels").alias("labels"))
    )

    def build_category_label(seed_words: Sequence[str]) -> Column:
        has_seed_word = col(TEXT).rlike(
            rf"(?iU)\b({'|'.join(map(re.escape, seed_words))})\b"
        )
        return ((element_at("labels", -1) == 1) & has_seed_word).cast("int")

    labels = concat(array(*map(build_category_label, seeds.values())), "labels").alias(
        "labels"
    )
    fold = pmod(F.hash(lit(settings.seed), TEXT), lit(settings.folds)).alias("fold")
    return as_bytes(deduplicated_df.select(TEXT, labels, fold))


def _select_discriminative_terms(
    sample_df: DataFrame, n_labels: int, settings: ChainSettings
) -> tuple[tuple[str, ...], np.ndarray]:
    """Return the terms most significantly over-represented for any label, and their log-odds ratios for that label."""

    def extract_distinct_words(rows: Iterator[tuple]) -> Iterator[tuple]:
        for text, labels, _ in rows:
            yield " ".join(set(_tokenize(text))).encode(), labels

    label_cols = [f"label_{i}" for i in range(n_labels)]
    sum_exprs = [F.sum(name).alias(name) for name in ("n", *label_cols)]
    doc_words_df = map_records(
        sample_df, extract_distinct_words, "words binary, labels array<int>"
    ).select(
        explode(split(col("words").cast("string"), " ")).alias("word"),
        lit(1).alias("n"),
        *(col("labels")[i].alias(name) for i, name in enumerate(label_cols)),
    )
    word_counts_df = materialize(
        doc_words_df.filter(col("word") != "").groupBy("word").agg(*sum_exprs)
    )
    totals = word_counts_df.agg(*sum_exprs).first()

    def build_term_score(label_col: str) -> Column:
        base_rate = (totals[label_col] + 0.5) / (totals["n"] + 1)
        positive_rate = (col(label_col) + 0.5) / (col("n") + 1)
        kl_divergence = positive_rate * log(positive_rate / base_rate) + (
            1 - positive_rate
        ) * log((1 - positive_rate) / (1 - base_rate))
        log_odds_ratio = log(
            positive_rate / (1 - positive_rate) * (1 - base_rate) / base_rate
        )
        score = struct(
            (col("n") * kl_divergence).alias("evidence"), log_odds_ratio.alias("ratio")
        )
        return when(
            (col(label_col) >= settings.min_term_count) & (positive_rate > base_rate),
            score,
        )

    if not totals["n"]:
        return (), np.empty(0)
    stems = [
        when(F.length("word") >= length, substring("word", 1, length))
        for length in STEM_LENGTHS
    ]
    terms_df = word_counts_df.withColumn(
        "term", explode(array(concat("word", lit(WORD_END)), *stems))
    ).dropna()
    best_score = array_max(array(*map(build_term_score, label_cols))).alias("strongest")
    scored_terms_df = (
        terms_df.groupBy("term").agg(*sum_exprs).select("term", best_score).dropna()
    )
    top_terms = (
        scored_terms_df.orderBy(desc("strongest"), "term")
        .limit(settings.max_terms)
        .collect()
    )
    return tuple(term for term, _ in top_terms), np.array(
        [score["ratio"] for _, score in top_terms]
    )


def _collect_training_data(
    sample_df: DataFrame, terms: tuple[str, ...], n_labels: int
) -> tuple[SparseRows, np.ndarray, np.ndarray]:
    """Collect the sample's features, labels and folds in an order that is independent of partitioning."""

    def vectorize_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        vectorize = _build_term_vectorizer(terms)
        for text, labels, fold in rows:
            densities = vectorize(text)
            yield zlib.crc32(text), np.flatnonzero(densities), densities[
                densities > 0
            ], labels, fold

    schema = "place long, terms array<long>, densities array<double>, labels array<int>, fold int"
    table = (
        map_records(sample_df, vectorize_partition, schema).toArrow().sort_by("place")
    )
    col_indices, values, flat_labels = (
        pc.list_flatten(table[name]).to_numpy()
        for name in ("terms", "densities", "labels")
    )
    row_indices = np.repeat(
        np.arange(len(table)), pc.list_value_length(table["terms"]).to_numpy()
    )
    features = SparseRows(row_indices, col_indices, values, (len(table), len(terms)))
    return features, flat_labels.reshape(-1, n_labels), table["fold"].to_numpy()


def _tokenize(text: bytes) -> list[str]:
    return _WORD.findall(text.decode(errors="replace").lower())


def _build_term_vectorizer(terms: Sequence[str]) -> Callable[[bytes], np.ndarray]:
    """Build a function that converts text to a vector of ``log(1 + density)`` values, one per term."""
    terms_by_prefix = defaultdict(list)
    for index, term in enumerate(terms):
        terms_by_prefix[term[: STEM_LENGTHS.start]].append((index, term))

    def match_terms(chunk: bytes) -> tuple[int, ...]:
        term_indices = []
        for word in _tokenize(chunk):
            word += WORD_END
            if candidates := terms_by_prefix.get(word[: STEM_LENGTHS.start]):
                term_indices += [
                    index for index, term in candidates if word.startswith(term)
                ]
        return tuple(term_indices)

    match_terms_cached = WordCache(match_terms, WORD_CACHE_SIZE).__getitem__

    def vectorize(text: bytes) -> np.ndarray:
        counts = np.zeros(len(terms))
        smoothed_length = PADDING_WORDS
        for chunks in iter_word_chunks(text):
            np.add.at(
                counts,
                list(
                    chain.from_iterable(filter(None, map(match_terms_cached, chunks)))
                ),
                1,
            )
            smoothed_length += len(chunks)
        return np.log1p(counts * (DENSITY_WORDS / smoothed_length))

    return vectorize
