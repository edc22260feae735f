"""Resumable, histogram-based training for `GBTClassifier`.

The classifier's own `fit` supports neither early stopping with patience nor warm starts, and at every level
of every tree it aggregates all rows and shuffles each task's statistics. This module bins the rows into cached
blocks that store their margins, so each level takes one pass that sums fixed-size histograms. Bin edges,
random sampling, the loss and the fitted model's class match the classifier's.
"""

from __future__ import annotations

import json
import math
import pickle
import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import chain, groupby, pairwise
from operator import attrgetter, itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickframe.functions.sql import literal
from clickframe.models.base import MAX_EXAMPLES_PER_TASK
from clickframe.models.first_tree import grow_first_tree, label_totals
from clickframe.models.histograms import (
    COUNT_BITS,
    Block,
    Rules,
    Tree,
    block_totals,
    for_scoring,
    grow_tree,
    listed_bins,
    reached_nodes,
    stump,
    weight_of,
)
from clickframe.runtime import tree_reduce_depth, new_scratch_path, run_concurrently

BLOCK_ROWS_SETTING = "spark.clickframe.boostingBlockRows"

# Blocks store row sampling masks for this many rounds. They are then rebuilt, which also truncates their lineage.
ROUNDS_PER_BINNING = 64

# With multiple tasks, every pass transfers the blocks from the JVM to Python. Blocks are therefore kept small,
# and their sparse bin lists omit columns with more than this fraction of values outside the most frequent bin.
_CELLS_PER_BLOCK = 1 << 22
_VARIED_SHARE = 0.6

# The classifier computes bin edges from a sample of this many rows, or `maxBins` squared if that is larger.
_BIN_EDGE_SAMPLE_ROWS = 10_000

_MAX_LINEAR_SEARCH_EDGES = 128
_MAX_BLOCKS_PER_TASK = 4

# Limits the number of histogram aggregation passes in flight across all concurrent fits.
_pass_semaphore = threading.BoundedSemaphore(4)

_SHAPE_SETTINGS = """numClasses maxBins featureArity unorderedFeatures numBins impurity quantileStrategy maxDepth
    minInstancesPerNode minWeightFractionPerNode minInfoGain numTrees numFeaturesPerNode""".split()

_INT = pa.int32()
_DOUBLE = pa.float64()
_DOUBLES = pa.list_(pa.float64())
_NODE = pa.struct(
    {
        "id": _INT,
        "prediction": _DOUBLE,
        "impurity": _DOUBLE,
        "impurityStats": _DOUBLES,
        "rawCount": pa.int64(),
        "gain": _DOUBLE,
        "leftChild": _INT,
        "rightChild": _INT,
        "split": pa.struct(
            {
                "featureIndex": _INT,
                "leftCategoriesOrThreshold": _DOUBLES,
                "numCategories": _INT,
            }
        ),
    }
)

# Returns whether to stop boosting, given the holdout losses so far.
StopCondition = Callable[[Sequence[float | None]], bool]

# Sums statistics over a group of blocks.
BlockAggregator = Callable[[Iterable[Block]], list[np.ndarray]]


class Booster:
    """Incremental trainer that tracks the fitted `trees` and the holdout `losses` after each round.

    `rows` must contain `label`, `is_held_out`, and the classifier's weight column and feature vector. That vector
    is the `features` array followed by the `_levels` vector, if present. Non-clicks have weight 1.
    """

    def __init__(
        self, classifier: GBTClassifier, rows: DataFrame, click_weight: float
    ) -> None:
        self.classifier = classifier
        self.rows = rows
        self.trees = []
        self.losses = []
        count_exprs = (
            "count(*)",
            "count_if(NOT is_held_out)",
            "count_if(NOT is_held_out AND label = 1)",
        )
        (n_rows, n_training, n_clicks), spark = (
            rows.selectExpr(*count_exprs).first(),
            rows.sparkSession,
        )
        total_weight = click_weight * n_clicks + (n_training - n_clicks)
        self.borders, self.levels = _compute_bin_edges(
            classifier, rows.where("NOT is_held_out"), n_training, total_weight
        )
        bins_per_column = [
            self.levels.get(column, len(edges) + 1)
            for column, edges in enumerate(self.borders)
        ]
        self.rules = Rules(
            starts=np.cumsum([0, *bins_per_column]),
            most_bins=max(bins_per_column),
            number_type=np.min_scalar_type(sum(bins_per_column)),
            categories=sorted(self.levels),
            click_weight=click_weight,
            max_depth=classifier.getMaxDepth(),
            learning_rate=classifier.getStepSize(),
            drawn_columns=math.ceil(
                float(classifier.getFeatureSubsetStrategy()) * len(bins_per_column)
            ),
            min_leaf_rows=classifier.getMinInstancesPerNode(),
            min_leaf_weight=classifier.getMinWeightFractionPerNode() * total_weight,
            min_gain=classifier.getMinInfoGain(),
            seed=classifier.getSeed(),
            # Weighted residuals are rounded to multiples of this, so their sums are exact regardless of task order.
            grain=2.0 ** (math.ceil(math.log2(8 * total_weight)) - 53),
            count_type=np.uint32 if n_rows < 2**32 else np.uint64,
            block_rows=int(
                spark.conf.get(BLOCK_ROWS_SETTING, str(MAX_EXAMPLES_PER_TASK))
            ),
        )
        n_blocks = math.ceil(n_rows / self.rules.block_rows)
        n_cores = spark.sparkContext.defaultParallelism
        self.tasks = max(
            min(n_blocks, n_cores), math.ceil(n_blocks / _MAX_BLOCKS_PER_TASK)
        )

    def grow(
        self, max_rounds: int, is_done: StopCondition = lambda losses: False
    ) -> None:
        """Add trees until the ensemble has `max_rounds` of them or `is_done` returns True."""
        while len(self.losses) < max_rounds and not is_done(self.losses):
            last_round = min(max_rounds, len(self.losses) + ROUNDS_PER_BINNING)
            blocks, run_rounds = self._blocks(last_round), partial(
                _run_rounds, self.rules, self.losses, last_round, is_done
            )
            if self.tasks == 1:
                ((trees, self.losses),) = blocks.mapPartitions(
                    lambda partition: [run_rounds(_LocalBlocks(partition))]
                ).collect()
            else:
                cached_blocks = _DistributedBlocks(blocks)
                try:
                    trees, self.losses = run_rounds(cached_blocks)
                finally:
                    cached_blocks.release()
            self.trees += trees

    def _blocks(self, last_round: int) -> RDD:
        rules = self.rules
        bin_edges = self.borders
        trees = list(map(for_scoring, self.trees))
        subsampling_rate = literal(self.classifier.getSubsamplingRate())
        is_distributed = self.tasks > 1
        sampling_sql = ", ".join(
            f"rand({rules.seed + i + 1}) < {subsampling_rate}"
            for i in range(len(trees), last_round + 1)
        )
        input_df = self.rows.select(
            "features",
            *(
                [vector_to_array("_levels").alias("levels")]
                if "_levels" in self.rows.columns
                else []
            ),
            F.spark_partition_id().alias("partition"),
            F.expr("label = 1 AS clicked"),
            "is_held_out",
            F.expr(
                f"IF(is_held_out, array_repeat(false, {last_round + 1 - len(trees)}), array({sampling_sql})) AS draws"
            ),
        )

        def build_serialized_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _build_binned_blocks(
                batches, bin_edges, rules, is_distributed
            ):
                block.first_round = len(trees)
                yield pa.record_batch(
                    {"block": [pickle.dumps(_update_block(block, trees, rules))]}
                )

        serialized_df = input_df.coalesce(self.tasks).mapInArrow(
            build_serialized_blocks, "block binary"
        )
        return serialized_df.rdd.map(lambda row: pickle.loads(row.block))

    def ensemble(self, count: int) -> GBTClassificationModel:
        """Export the first `count` trees as a Spark ML model, via scratch files since Spark ML can only load them."""
        spark = self.rows.sparkSession
        path = new_scratch_path(self.rows.sparkSession)

        def build_metadata(class_name: str, **extra_fields: int) -> str:
            params = {
                "impurity": "variance",
                "featuresCol": self.classifier.getFeaturesCol(),
            }
            header = {
                "class": f"org.apache.spark.ml.{class_name}",
                "uid": self.classifier.uid,
                "sparkVersion": spark.version,
            }
            return json.dumps(
                {
                    **header,
                    "timestamp": 0,
                    "paramMap": params,
                    "defaultParamMap": {},
                    **extra_fields,
                }
            )

        model_metadata = build_metadata(
            "classification.GBTClassificationModel",
            numFeatures=len(self.borders),
            numTrees=count,
        )
        trees_metadata = {
            "treeID": np.arange(count, dtype=np.int32),
            "metadata": [build_metadata("regression.DecisionTreeRegressionModel")]
            * count,
            "weights": [
                _tree_weight(self.rules, tree_idx) for tree_idx in range(count)
            ],
        }
        nodes = pa.concat_tables(map(self._node_table, range(count))).combine_chunks()
        run_concurrently(
            spark,
            lambda: spark.createDataFrame(
                pa.table({"value": [model_metadata]})
            ).write.text(f"{path}/metadata"),
            lambda: spark.createDataFrame(pa.table(trees_metadata))
            .coalesce(1)
            .write.parquet(f"{path}/treesMetadata"),
            lambda: spark.createDataFrame(nodes)
            .coalesce(1)
            .write.parquet(f"{path}/data"),
        )
        return GBTClassificationModel.load(path)

    def _node_table(self, tree_idx: int) -> pa.Table:
        """Return a tree's nodes in Spark ML's persistence format, in preorder with the left subtree first.

        Predictions, gains and weights are populated. Node impurity (variance) is never read, so it is left at 0.
        """
        tree = self.trees[tree_idx]
        preorder = []
        stack = [0]
        left_children = tree.left.tolist()
        weights = weight_of(self.rules, *tree.sums[:2])
        while stack:
            preorder.append(node := stack.pop())
            stack += (
                [left_children[node] + 1, left_children[node]]
                if left_children[node] != node
                else []
            )
        ids = {node: i for i, node in enumerate(preorder)}
        records = []
        for node in preorder:
            split_fields = (-1.0, -1, -1, (-1, [], -1))
            column = int(tree.column[node])
            if left_children[node] != node:
                goes_right = tree.turns[tree.start[node] :]
                n_categories = self.levels.get(column, -1)
                split_values = (
                    np.flatnonzero(~goes_right[:n_categories])
                    if n_categories > 0
                    else self.borders[column][[goes_right.argmax() - 1]]
                )
                split_fields = (
                    tree.gain[node],
                    ids[left_children[node]],
                    ids[left_children[node] + 1],
                    (column, split_values.tolist(), n_categories),
                )
            (n_rows, _, residual_sum), prediction = (
                tree.sums[:, node].tolist(),
                tree.value[node],
            )
            records.append(
                (
                    ids[node],
                    prediction,
                    0.0,
                    [weights[node], residual_sum, residual_sum * prediction],
                    int(n_rows),
                    *split_fields,
                )
            )
        return pa.table(
            {
                "treeID": np.full(len(preorder), tree_idx, np.int32),
                "nodeData": pa.array(records, _NODE),
            }
        )


def _compute_bin_edges(
    classifier: GBTClassifier, train_df: DataFrame, n_rows: int, total_weight: float
) -> tuple[list[np.ndarray], dict[int, int]]:
    """Return the classifier's bin edges per column and the cardinality of each categorical column.

    Only the JVM classes expose these, and they also reject out-of-range parameters. They would convert every
    row to a vector twice before sampling, so this function takes the same sample up front.
    """
    spark = train_df.sparkSession
    jvm = train_df.sparkSession._jvm
    ml = jvm.org.apache.spark.ml
    mllib_tree = jvm.org.apache.spark.mllib.tree
    dataset_utils, random_forest = (
        getattr(getattr(package, name), "MODULE$")
        for package, name in (
            (ml.util, "DatasetUtils$"),
            (ml.tree.impl, "RandomForest$"),
        )
    )
    classifier._transfer_params_to_java()
    java_classifier = classifier._java_obj
    cardinalities = ml.util.MetadataUtils.getCategoricalFeatures(
        train_df._jdf.schema().apply(classifier.getFeaturesCol())
    )
    strategy = java_classifier.getOldBoostingStrategy(
        cardinalities, mllib_tree.configuration.Algo.Regression()
    ).treeStrategy()
    sample_jdf = train_df._jdf
    sample_size = max(classifier.getMaxBins() ** 2, _BIN_EDGE_SAMPLE_ROWS)
    if (fraction := sample_size / n_rows) < 1:
        seed = jvm.org.apache.spark.util.random.XORShiftRandom(
            classifier.getSeed()
        ).nextInt()
        input_columns = ("label", classifier.getWeightCol(), "features", "_levels")
        projected_df = train_df.select(
            *[name for name in input_columns if name in train_df.columns]
        )
        sample_rdd = (
            projected_df._jdf.queryExecution().toRdd().sample(False, fraction, seed)
        )
        sample_df = DataFrame(
            spark._jsparkSession.internalCreateDataFrame(
                sample_rdd, projected_df._jdf.schema(), False
            ),
            spark,
        )
        inputs = (
            F.concat("features", vector_to_array("_levels"))
            if "_levels" in sample_df.columns
            else "features"
        )
        sample_jdf = sample_df.withColumn(
            classifier.getFeaturesCol(), array_to_vector(inputs)
        )._jdf
    instances = dataset_utils.extractInstances(
        java_classifier, sample_jdf, jvm.scala.Option.empty()
    ).cache()
    try:
        metadata = ml.tree.impl.DecisionTreeMetadata.buildMetadata(
            instances, strategy, 1, "all"
        )
        if fraction < 1:
            # Bin edges depend on the sample's expected size and weight, not the actual ones.
            remaining_args = (getattr(metadata, name)() for name in _SHAPE_SETTINGS)
            metadata = ml.tree.impl.DecisionTreeMetadata(
                metadata.numFeatures(),
                sample_size,
                fraction * total_weight,
                *remaining_args,
            )
        splits = random_forest.findSplits(instances, metadata, classifier.getSeed())
    finally:
        instances.unpersist(False)
    cardinalities = dict(
        jvm.scala.jdk.javaapi.CollectionConverters.asJava(cardinalities)
    )
    # Serialize to JSON to fetch the bin edges in one JVM call instead of two per edge.
    jackson = jvm.com.fasterxml.jackson
    mapper = jackson.databind.ObjectMapper().setVisibility(
        jackson.annotation.PropertyAccessor.FIELD,
        jackson.annotation.JsonAutoDetect.Visibility.ANY,
    )
    splits_by_column = json.loads(mapper.writeValueAsString(splits))
    bin_edges = [
        np.array([split["threshold"] for split in column_splits], float)
        for column_splits in splits_by_column
    ]
    return bin_edges, cardinalities


def _assign_bins(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return each value's bin: the number of edges below it. For few edges, a branchless scan beats binary search."""
    if values.dtype != np.float32 or len(edges) > _MAX_LINEAR_SEARCH_EDGES:
        return edges.searchsorted(values)
    float32_edges = edges.astype(np.float32)
    rounded_down = np.where(
        float32_edges > edges, np.nextafter(float32_edges, -np.inf), float32_edges
    )
    return (values > rounded_down[:, None]).view(np.uint8).sum(axis=0, dtype=np.uint8)


def _build_binned_blocks(
    batches: Iterator[pa.RecordBatch],
    bin_edges: list[np.ndarray],
    rules: Rules,
    is_distributed: bool,
) -> Iterator[Block]:
    """Yield binned blocks, each from one `partition`. Blocks in a `stretch` can be counted together without overflow."""
    bin_dtype = np.min_scalar_type(rules.most_bins - 1)
    max_rows = (
        min(rules.block_rows, math.ceil(_CELLS_PER_BLOCK / len(bin_edges)))
        if is_distributed
        else rules.block_rows
    )

    def to_matrix(list_array: pa.Array) -> np.ndarray:
        return (
            list_array.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(list_array), -1)
        )

    def bin_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        inputs = [
            to_matrix(batch[name]).T.copy()
            for name in ("features", "levels")
            if name in batch.schema.names
        ]
        if not all(np.isfinite(matrix).all() for matrix in inputs):
            raise ValueError("the inputs of trees must be finite")
        bins = np.empty((len(bin_edges), len(batch)), bin_dtype)
        for column, values in zip(range(len(bin_edges)), chain(*inputs), strict=True):
            bins[column] = (
                values
                if column in rules.categories
                else _assign_bins(values, bin_edges[column])
            )
        flags = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("clicked", "is_held_out")
        )
        return (
            bins,
            np.packbits(to_matrix(batch["draws"]), axis=1, bitorder="little").T.copy(),
            *flags,
        )

    def iter_keyed_slices() -> Iterator[tuple[tuple[int, int, int], pa.RecordBatch]]:
        row_offset, partition_offsets = 0, {}
        for batch in filter(len, batches):
            partition_ids = batch["partition"].to_numpy()
            for start, end in pairwise(
                [0, *np.flatnonzero(np.diff(partition_ids)) + 1, len(batch)]
            ):
                block_idx = (
                    row_offset
                    - partition_offsets.setdefault(partition_ids[start], row_offset)
                ) // max_rows
                yield (
                    partition_ids[start],
                    row_offset >> (COUNT_BITS - 1),
                    block_idx,
                ), batch[start:end]
                row_offset += end - start

    most_frequent_bins = is_dense = None
    for (partition_id, count_group, _), block_slices in groupby(
        iter_keyed_slices(), itemgetter(0)
    ):
        binned_slices = [bin_batch(batch_slice) for _, batch_slice in block_slices]
        bins, sample_masks, clicked, is_held_out = (
            np.concatenate(arrays, axis=-1) for arrays in zip(*binned_slices)
        )
        state = {
            "weights": np.array([1, rules.click_weight]),
            "margin": np.zeros(len(clicked)),
            "rounds": 0,
        }
        if most_frequent_bins is None:
            most_frequent_bins = np.array(
                [np.bincount(column).argmax() for column in bins], bin_dtype
            )
            is_dense = is_distributed & (
                (bins != most_frequent_bins[:, None]).mean(axis=1) > _VARIED_SHARE
            )
        sparse_bins = listed_bins(
            bins,
            (bins != most_frequent_bins[:, None]) & ~is_dense[:, None] & ~is_held_out,
            rules,
        )
        state |= {
            "usual": most_frequent_bins,
            "unusual": sparse_bins,
            "varied": np.flatnonzero(is_dense).tolist(),
        }
        group_keys = {"partition": partition_id, "stretch": count_group}
        yield Block(
            bins=bins,
            draws=sample_masks,
            clicked=clicked.view(np.uint8),
            is_held_out=is_held_out,
            **state,
            **group_keys,
        )


def _tree_weight(rules: Rules, tree_idx: int) -> float:
    return rules.learning_rate if tree_idx else 1.0


def _update_block(old: Block, trees: Sequence[Tree], rules: Rules) -> Block:
    """Apply `trees` to a copy of the block, updating margins, holdout loss and the next tree's sample and residuals."""
    block = Block(**vars(old))
    row_indices = np.arange(len(old.margin))
    for tree in trees:
        margin_updates = _tree_weight(rules, block.rounds) * tree.value
        block.margin = block.margin + margin_updates.take(
            reached_nodes(tree, block.bins, row_indices, rules)
        )
        block.rounds += 1
    signed_labels = 2.0 * block.clicked - 1
    weights = block.weights.take(block.clicked)
    holdout_indices = row_indices[block.is_held_out]
    signed_logits = 2 * signed_labels * block.margin
    with np.errstate(over="ignore"):
        residuals = 4 * signed_labels / (1 + np.exp(signed_logits))
    losses = 2 * np.logaddexp(0, -signed_logits[holdout_indices])
    block.loss = np.array(
        [(weights[holdout_indices] * losses).sum(), weights[holdout_indices].sum()]
    )
    byte, bit = divmod(block.rounds - block.first_round, 8)
    block.drawn = np.flatnonzero(block.draws[byte] & (1 << bit) > 0).astype(np.int32)
    block.pull = (
        np.rint((weights * residuals).take(block.drawn) / rules.grain) * rules.grain
    )
    block.reached = None
    return block


def _run_rounds(
    rules: Rules,
    losses: list,
    last_round: int,
    is_done: StopCondition,
    blocks: _LocalBlocks | _DistributedBlocks,
) -> tuple[list[Tree], list]:
    """Boost until `last_round` or `is_done`, and return the new trees and the full holdout loss history."""

    def aggregate_residual_stats(tree: Tree, nodes: np.ndarray) -> list[np.ndarray]:
        return blocks.summed(
            partial(block_totals, tree=tree, nodes=nodes, rules=rules), "stretch"
        )

    def aggregate_label_stats(tree: Tree, nodes: np.ndarray) -> list[np.ndarray]:
        return blocks.summed(
            partial(label_totals, tree=tree, nodes=nodes, rules=rules), "partition"
        )

    def compute_loss_and_root_stats() -> tuple[float | None, list[np.ndarray]]:
        (loss, weight), *root_stats = aggregate_residual_stats(
            stump(rules), np.zeros(1, np.intp)
        )
        return float(loss / weight) if weight else None, root_stats

    trees, losses, root_stats = (
        [],
        list(losses),
        compute_loss_and_root_stats()[1] if losses else None,
    )
    while len(losses) < last_round and not is_done(losses):
        if losses:
            trees.append(
                grow_tree(
                    rules,
                    rules.seed + len(losses),
                    root_stats,
                    lambda *args: aggregate_residual_stats(*args)[1:],
                )
            )
        else:
            trees.append(grow_first_tree(rules, aggregate_label_stats))
        blocks.update(
            partial(_update_block, trees=[for_scoring(trees[-1])], rules=rules)
        )
        loss, root_stats = compute_loss_and_root_stats()
        losses.append(loss)
    return trees, losses


def _add_arrays(first: list[np.ndarray], second: list[np.ndarray]) -> list[np.ndarray]:
    return [a + b for a, b in zip(first, second)]


def _aggregate_blocks_by(
    key: str, count: BlockAggregator, blocks: Iterable[Block]
) -> Iterator[list[np.ndarray]]:
    return (count(group) for _, group in groupby(blocks, attrgetter(key)))


class _DistributedBlocks:
    """Blocks cached across the executors. Each aggregation runs a Spark job.

    The JVM already stores them as bytes. A serialized storage level would add decompression to every pass.
    """

    def __init__(self, blocks: RDD) -> None:
        self.cached = [blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)]
        self.merges = tree_reduce_depth(blocks)

    def update(self, update_fn: Callable[[Block], Block]) -> None:
        self.cached.append(
            self.cached[-1].map(update_fn).persist(StorageLevel.MEMORY_AND_DISK_DESER)
        )

    def summed(self, count: BlockAggregator, key: str) -> list[np.ndarray]:
        with _pass_semaphore:
            sums = (
                self.cached[-1]
                .mapPartitions(partial(_aggregate_blocks_by, key, count))
                .treeReduce(_add_arrays, self.merges)
            )
        self.release(keep=1)
        return sums

    def release(self, keep: int = 0) -> None:
        while len(self.cached) > keep:
            self.cached.pop(0).unpersist()


class _LocalBlocks:
    """In-memory blocks for a dataset small enough for one task, which needs no synchronization between tree levels."""

    def __init__(self, blocks: Iterable[Block]) -> None:
        self.blocks = list(blocks)

    def update(self, update_fn: Callable[[Block], Block]) -> None:
        self.blocks = list(map(update_fn, self.blocks))

    def summed(self, count: BlockAggregator, key: str) -> list[np.ndarray]:
        return reduce(_add_arrays, _aggregate_blocks_by(key, count, self.blocks))
