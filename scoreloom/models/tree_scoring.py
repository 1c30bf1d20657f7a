"""Vectorized batch scoring for gradient-boosted trees.

Spark ML builds a vector for every row and traverses each tree in turn. However, all values of a feature between two
adjacent thresholds rule out the same leaves. This module precomputes a lookup table per feature, with a bitmask of the
reachable leaves for each bin and tree. ANDing one lookup per feature identifies a row's leaf in every tree.
"""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, exp

from scoreloom.models.preprocessor import PreprocessorModel

MAX_LEAVES = 32
# Sized so that a chunk's leaf bitmasks fit in the CPU cache.
CHUNK_ROWS = 512
_NODE = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


class _TreeSplit(NamedTuple):
    """A split that sends values in ``(low, high]`` right and all others left. ``left`` and ``right`` are leaf bitmasks."""

    tree: int
    low: float
    high: float
    left: int
    right: int


def build_tree_scorer(model: PipelineModel) -> Callable[[str], Column] | None:
    """Build a function that maps an ``as_fields`` column to a regressor's prediction or a classifier's probability.

    Return None unless the model is a preprocessor followed by boosted trees that have at most ``MAX_LEAVES`` leaves
    each and use only threshold splits.
    """
    match model.stages:
        case [PreprocessorModel() as preprocessor, GBTRegressionModel() as gbt_model]:
            return _build_leaf_sum_scorer(gbt_model, preprocessor)
        case [
            PreprocessorModel() as preprocessor,
            GBTClassificationModel() as gbt_model,
        ]:
            if margin_udf := _build_leaf_sum_scorer(gbt_model, preprocessor):
                return lambda features_col: 1 - 1 / (
                    1 + exp(2 * margin_udf(features_col))
                )
    return None


def _build_leaf_sum_scorer(
    model: GBTRegressionModel | GBTClassificationModel, preprocessor: PreprocessorModel
) -> Callable[[str], Column] | None:
    # The debug string is the only access to the nodes from Python. It lists them in preorder, at full precision.
    debug_string = model.toDebugString
    tree_dumps = debug_string.split("  Tree ")[1:]
    if " in {" in debug_string or any(
        dump.count("Predict") > MAX_LEAVES for dump in tree_dumps
    ):
        return None
    numeric_width = preprocessor.numeric_width
    splits_by_field = defaultdict(list)
    slot_to_field = np.repeat(
        np.arange(numeric_width + len(preprocessor.one_hot)),
        [*[1] * numeric_width, *preprocessor.one_hot],
    ).tolist()

    def parse_node(
        tree_index: int, nodes: Iterator[tuple[str, str, str]], leaves: list[float]
    ) -> int:
        feature_index, threshold, prediction = next(nodes)
        if prediction:
            leaves.append(float(prediction))
            return 1 << (len(leaves) - 1)
        slot = int(feature_index)
        left_mask = parse_node(tree_index, nodes, leaves)
        right_mask = parse_node(tree_index, nodes, leaves)
        bounds = (
            (float(threshold), math.inf) if slot < numeric_width else (slot - 1, slot)
        )
        splits_by_field[slot_to_field[slot]].append(
            _TreeSplit(tree_index, *bounds, left_mask, right_mask)
        )
        return left_mask | right_mask

    root_masks = np.zeros(len(tree_dumps), np.uint32)
    leaf_values = np.zeros((len(tree_dumps), MAX_LEAVES))
    for tree_index, (dump, weight) in enumerate(
        zip(tree_dumps, model.treeWeights, strict=True)
    ):
        root_masks[tree_index] = parse_node(
            tree_index, iter(_NODE.findall(dump)), leaves := []
        )
        leaf_values[tree_index, : len(leaves)] = np.multiply(leaves, weight)
    return _build_lookup_scorer(
        {
            field: _build_leaf_table(splits, root_masks)
            for field, splits in splits_by_field.items()
        },
        root_masks,
        leaf_values,
    )


def _build_leaf_table(
    splits: Sequence[_TreeSplit], root_masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one field's upper bin edges and its bitmasks of reachable leaves, indexed by bin and tree."""
    edges = np.unique(
        [
            float(bound)
            for split in splits
            for bound in (split.low, split.high)
            if bound < math.inf
        ]
    )
    bin_masks = np.tile(root_masks, (len(edges) + 1, 1))
    for tree_index, low, high, left_mask, right_mask in splits:
        start, end = edges.searchsorted([low, high]) + 1
        unreachable_masks = np.full(len(bin_masks), right_mask, np.uint32)
        unreachable_masks[start:end] = left_mask
        bin_masks[:, tree_index] &= ~unreachable_masks
    return edges, bin_masks


def _build_lookup_scorer(
    tables: dict[int, tuple], root_masks: np.ndarray, leaf_values: np.ndarray
) -> Callable[[str], Column]:
    """Build an Arrow UDF that sums leaf values. It captures only arrays, so executors do not need this library."""
    # Casting a single-bit mask to float32 puts the bit's index in the exponent, which is stored with a bias of 127.
    offsets = np.arange(len(leaf_values)) * MAX_LEAVES - 127

    def sum_leaf_values(batch: pa.Array) -> pa.Array:
        fields = [field.to_numpy(zero_copy_only=False) for field in batch.flatten()]
        sums = np.empty(len(batch))
        binned_fields = [
            (edges.searchsorted(fields[field]), bin_masks)
            for field, (edges, bin_masks) in tables.items()
        ]
        for start in range(0, len(sums), CHUNK_ROWS):
            chunk = slice(start, start + CHUNK_ROWS)
            leaf_masks = np.tile(root_masks, (len(sums[chunk]), 1))
            for bin_indices, bin_masks in binned_fields:
                leaf_masks &= bin_masks.take(bin_indices[chunk], axis=0, mode="wrap")
            exponents = leaf_masks.astype(np.float32).view(np.int32) >> 23
            sums[chunk] = leaf_values.take(exponents + offsets, mode="wrap").sum(axis=1)
        return pa.array(sums)

    return arrow_udf(sum_leaf_values, "double")
