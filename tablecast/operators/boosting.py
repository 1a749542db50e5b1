"""Gradient-boosted regression trees that scan a large table once instead of once per tree level.

Trees are trained on binned features. Under squared error, rows with identical bins are equivalent
to a single row with their mean label, weighted by their count. Rows are therefore pre-aggregated
into one cell per bin combination, and MLlib trains on the cells. With few features, the cell count
plateaus as the table grows; with many, training is still distributed and no slower than on raw rows.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecast.functions.literals import quoted
from tablecast.functions.numbers import finite_or_null, is_finite
from tablecast.operators.binning import MAX_CATEGORY_CODES, fit_bins
from tablecast.operators.summaries import aggregate_batches
from tablecast.session import materialize
from tablecast.sources.scratch import scratch_tables

_FEATURES_COL = "_features"
_WEIGHT_COL = "_weight"

# Boosting starts a job per tree level, so its tasks should not be much smaller than this.
_CELLS_PER_TASK = 25_000

_LOSS_FUNCTIONS = {"squared": np.square, "absolute": np.abs}

# Matches a split or leaf in a tree's debug string, which lists nodes in depth-first order.
_TREE_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")

# (feature, threshold, "") for a split, or ("", "", prediction) for a leaf.
TreeNode = tuple[str, str, str]


@dataclass(frozen=True)
class BoostedTrees:
    """Columns and hyperparameters for a gradient-boosted tree model.

    ``max_bins`` sets the resolution of continuous features, including integer-valued ones listed
    in ``amounts``; see :mod:`tablecast.operators.binning`.
    """

    inputs: tuple[str, ...]
    label: str
    output: str = "prediction"
    n_estimators: int = 100
    learning_rate: float = 0.1
    max_depth: int = 3
    max_bins: int = 32
    amounts: tuple[str, ...] = ()

    @property
    def bin_columns(self) -> list[str]:
        """Names of the temporary columns that hold each feature's bin index."""
        return [f"_bin{index}" for index in range(len(self.inputs))]

    def fit(self, rows: DataFrame) -> PipelineModel:
        """Fit on rows with a finite label. The returned pipeline appends the ``output`` column."""
        with scratch_tables(rows.sparkSession) as write_scratch:
            return TrainingSet.prepare(self, write_scratch(self.examples(rows))).fit(
                self
            )

    def examples(self, rows: DataFrame, *extra_cols: str) -> DataFrame:
        """Select the training data. Write it out before fitting, which scans it several times."""
        return rows.filter(is_finite(F.col(self.label))).select(
            *self.inputs, self.label, *extra_cols
        )


@dataclass(frozen=True)
class TrainingSet:
    """Training data binned and aggregated into cells, reusable across model fits."""

    to_bins: SQLTransformer
    cells: DataFrame
    cell_count: int

    @classmethod
    def prepare(
        cls, trees: BoostedTrees, rows: DataFrame, keep: Sequence[str] = ()
    ) -> TrainingSet:
        """Aggregate :meth:`BoostedTrees.examples` by feature bins and the ``keep`` columns."""
        if rows.isEmpty():
            raise ValueError(f"no row has a finite {trees.label} to learn from")
        bin_exprs = zip(
            fit_bins(rows, trees.inputs, trees.max_bins, trees.amounts),
            trees.bin_columns,
        )
        select_list = ", ".join(f"{sql} AS {name}" for sql, name in bin_exprs)
        to_bins = SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")
        cells_df = materialize(
            to_bins.transform(rows)
            .groupBy(*keep, *trees.bin_columns)
            .agg(
                F.count("*").alias(_WEIGHT_COL),
                F.sum(finite_or_null(F.col(trees.label))).alias("_total"),
            )
        )
        return cls(
            to_bins, cells_df, cells_df.select(trees.bin_columns).distinct().count()
        )

    def fit(self, trees: BoostedTrees, where: Column | None = None) -> PipelineModel:
        """Fit on the cells, optionally filtered by a ``where`` condition on the ``keep`` columns."""
        bin_cols = trees.bin_columns
        assembler = VectorAssembler(inputCols=bin_cols, outputCol=_FEATURES_COL)
        mean_label = F.sum("_total") / F.sum(_WEIGHT_COL)
        cells_df = (
            (self.cells if where is None else self.cells.filter(where))
            .repartition(math.ceil(self.cell_count / _CELLS_PER_TASK), *bin_cols)
            .groupBy(bin_cols)
            .agg(F.sum(_WEIGHT_COL).alias(_WEIGHT_COL), mean_label.alias(trees.label))
            .sortWithinPartitions(bin_cols)
        )
        booster = GBTRegressor(
            featuresCol=_FEATURES_COL,
            labelCol=trees.label,
            weightCol=_WEIGHT_COL,
            predictionCol=trees.output,
            maxIter=trees.n_estimators,
            stepSize=trees.learning_rate,
            maxDepth=trees.max_depth,
            # MLlib finds splits in a sample of maxBins squared cells, which must cover every bin.
            maxBins=max(
                MAX_CATEGORY_CODES + 4 * trees.max_bins, math.isqrt(self.cell_count)
            )
            + 2,
            seed=0,
        )
        # MLlib pairs rows with their residuals by position, so a recomputed partition must keep
        # the same row order. Reading from a checkpoint guarantees that.
        gbt_model = booster.fit(
            materialize(assembler.transform(cells_df).drop(*bin_cols))
        )
        temp_cols = ", ".join([*bin_cols, _FEATURES_COL])
        drop_temp_cols = SQLTransformer(
            statement=f"SELECT * EXCEPT ({temp_cols}) FROM __THIS__"
        )
        return PipelineModel([self.to_bins, assembler, gbt_model, drop_temp_cols])


def compute_staged_errors(
    model: PipelineModel, rows: DataFrame, loss: str, weight: Column | None = None
) -> list[float]:
    """Compute the weighted mean ``squared`` or ``absolute`` error after each tree, in one pass.

    Errors are computed per row, but consecutive rows with identical bins share one tree traversal.
    """
    if not isinstance(model.stages[-2], GBTRegressionModel):
        raise TypeError("the pipeline does not end in boosted trees")
    if loss not in _LOSS_FUNCTIONS:
        raise ValueError(f"loss must be one of {list(_LOSS_FUNCTIONS)}, not {loss!r}")
    *preprocessing_stages, assembler, booster, _ = model.stages
    label = F.col(booster.getLabelCol())
    bin_cols = assembler.getInputCols()
    nodes = parse_tree_nodes(booster)
    tree_weights = list(booster.treeWeights)
    loss_fn = _LOSS_FUNCTIONS[loss]

    def sum_batch_losses(*columns: pa.Array) -> np.ndarray:
        labels, weights, *bins = (column.to_numpy() for column in columns)
        bins = np.stack(bins)
        run_starts = np.flatnonzero(np.r_[True, np.diff(bins).any(axis=0)])
        cells = bins[:, run_starts]
        run_lengths = np.diff(run_starts, append=len(labels))
        node_iter = iter(nodes)
        predictions = np.zeros(len(run_starts))
        sums = [weights.sum()]
        for tree_weight in tree_weights:
            predictions += tree_weight * _leaf_values(node_iter, cells)
            sums.append(loss_fn(labels - predictions.repeat(run_lengths)) @ weights)
        return np.array(sums)

    weight = F.lit(1.0) if weight is None else weight.cast("double")
    labelled_df = rows.filter(is_finite(label)).withColumn(_WEIGHT_COL, weight)
    binned_df = (
        PipelineModel(preprocessing_stages)
        .transform(labelled_df)
        .select(label.cast("double"), _WEIGHT_COL, *bin_cols)
    )
    sums = aggregate_batches(
        binned_df.sortWithinPartitions(F.xxhash64(*bin_cols)), sum_batch_losses
    )
    return (
        [math.nan] * len(tree_weights)
        if sums is None
        else (sums[1:] / sums[0]).tolist()
    )


def parse_tree_nodes(booster: GBTRegressionModel) -> list[TreeNode]:
    """Parse the nodes of all trees into a flat list, each tree in pre-order."""
    return _TREE_NODE_PATTERN.findall(booster.toDebugString)


def fit_mean_baseline(
    rows: DataFrame, label: str, output: str = "prediction"
) -> PipelineModel:
    """Fit a baseline that predicts the mean of the finite labels for every row."""
    mean = rows.agg(F.avg(finite_or_null(F.col(label)))).first()[0]
    if mean is None:
        raise ValueError(f"no row has a finite {label} to learn from")
    statement = f"SELECT *, {mean!r}D AS {quoted(output)} FROM __THIS__"
    return PipelineModel([SQLTransformer(statement=statement)])


def _leaf_values(nodes: Iterator[TreeNode], cells: np.ndarray) -> np.ndarray | float:
    """Consume the next tree in ``nodes`` and evaluate it on ``cells`` (one row per feature)."""
    feature, threshold, prediction = next(nodes)
    if prediction:
        return float(prediction)
    left_mask = cells[int(feature)] <= float(threshold)
    return np.where(left_mask, _leaf_values(nodes, cells), _leaf_values(nodes, cells))
