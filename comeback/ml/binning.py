"""Prepare tree training data: bin features, aggregate rows with equal bins into cells, and partition into blocks."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from comeback.functions.columns import array_literal, parse_expressions
from comeback.ml.stages import matrix_to_arrow, arrow_to_matrix
from comeback.operators.distributions import compute_cumulative_counts
from comeback.operators.splitting import ClassCounts
from comeback.workspace import checkpoint

DEFAULT_BINS = 256

# Target number of training cells per block. A task processes one block at a time.
BLOCK_CELLS = 8_192
MIN_BLOCKS = 2

# Task startup overhead is roughly the cost of routing this many cells through one tree.
MIN_TASK_WORK = 150_000

# Cap the work per task, because a task keeps the aggregates of all its blocks in memory.
MAX_TASK_WORK = 1_000_000


class TrainingView(NamedTuple):
    """The feature subset to train on and the fold to hold out."""

    features: tuple[int, ...]
    held_out: int | None = None


class Binning(NamedTuple):
    """A training view and its features' bin edges, where each edge is the largest training value in its bin.

    The bins of all features are concatenated into histogram slots, so one sum by slot covers every candidate split.
    """

    view: TrainingView
    edges: Sequence[Sequence[float]]

    @property
    def slot_offsets(self) -> np.ndarray:
        """The first slot of each feature, followed by the total number of slots."""
        return np.cumsum([0, *map(len, self.edges)])


class Block(NamedTuple):
    """A batch of cells from one binning, with their `bins` and their training and held-out counts of labels 0 and 1.

    `entry_cell` and `entry_slot` are sparse (cell, slot) indices for the training cells. Each feature's lowest bin is
    omitted because its sums can be derived from the others, so zero-valued indicators need no entries. Slot 0 instead
    includes every training cell, to compute totals.
    """

    binning: int
    number: int
    bins: np.ndarray
    training: np.ndarray
    held_out: np.ndarray
    entry_cell: np.ndarray
    entry_slot: np.ndarray


def compute_bin_edges(
    rows: DataFrame, held_out: Collection[int | None], n_bins: int
) -> Mapping[tuple[int | None, int], list[float]]:
    """Compute the edges of up to `n_bins` weighted quantile bins per held-out fold and feature, from the other folds.

    Quantiles are exact because sketch-based ones vary between runs, which would make the trees nondeterministic.
    """
    training = rows.withColumn(
        "held_out", F.explode(array_literal(held_out, "array<int>"))
    ).filter("NOT fold <=> held_out")
    values = training.selectExpr(
        "held_out", "posexplode(features) AS (position, value)", "copies"
    )
    bins = compute_cumulative_counts(
        values, ["held_out", "position"], "copies"
    ).groupBy(
        *parse_expressions(
            "held_out",
            "position",
            f"({n_bins} * (2 * n_below + n_rows)) div (2 * n_total)",
        )
    )
    edges: dict[tuple[int | None, int], list[float]] = {}
    for row in sorted(
        bins.agg(F.max("value").alias("edge")).collect(), key=lambda row: row.edge
    ):
        edges.setdefault((row.held_out, row.position), []).append(row.edge)
    return edges


def count_blocks(n_cells: int) -> int:
    """Return the number of blocks for a binning with `n_cells` training cells."""
    return max(MIN_BLOCKS, -(-n_cells // BLOCK_CELLS))


def build_blocks(
    rows: DataFrame,
    binnings: Sequence[Binning],
    estimate_work: Callable[[Sequence[int]], int] = sum,
) -> tuple[RDD[Block], list[ClassCounts], list[int]]:
    """Return the blocks of all binnings, plus each binning's training class counts and number of training cells.

    A training cell's block and order within it depend only on the training cells. `estimate_work` maps the cell counts
    to the number of cells routed through a tree per pass, and only affects the number of partitions.
    """
    counts = ", ".join(f"sum(if(kind = {kind}, copies, 0))" for kind in range(4))
    binned = rows.mapInArrow(
        partial(_bin_batches, binnings),
        "binning int, bins array<int>, kind int, copies bigint",
    )
    cells = checkpoint(
        binned.groupBy("binning", "bins").agg(F.expr(f"array({counts}) AS counts"))
    )
    totals = parse_expressions(
        "sum(counts[0])", "sum(counts[1])", "count_if(counts[0] + counts[1] > 0)"
    )
    totals = sorted(cells.groupBy("binning").agg(*totals).collect())
    n_cells = [row[-1] for row in totals]
    n_blocks = list(map(count_blocks, n_cells))
    work = estimate_work(n_cells)

    block_offsets = np.cumsum([0, *n_blocks]).tolist()
    block_index = F.pmod(
        F.xxhash64("bins"), F.get(array_literal(n_blocks, "array<int>"), "binning")
    ).cast("int")
    global_index = (
        F.get(array_literal(block_offsets, "array<int>"), "binning") + block_index
    )
    parallelism = min(
        work // MIN_TASK_WORK, rows.sparkSession.sparkContext.defaultParallelism
    )
    n_partitions = min(
        max(MIN_BLOCKS, parallelism, -(-work // MAX_TASK_WORK)), block_offsets[-1]
    )
    partitioned = cells.withColumns(
        {"number": block_index, "place": global_index}
    ).repartitionById(n_partitions, "place")
    grouped = partitioned.groupBy("place", "binning", "number").agg(
        F.expr("sort_array(collect_list(struct(bins, counts)))")
    )
    blocks = grouped.rdd.map(
        partial(_row_to_block, [binning.slot_offsets for binning in binnings])
    )
    return blocks, [ClassCounts(*row[1:3]) for row in totals], n_cells


def _bin_batches(
    binnings: Sequence[Binning], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply every binning to each row. `kind` is the row's label, plus 2 if the row is held out."""
    for batch in batches:
        features, fold, label = (
            arrow_to_matrix(batch["features"]),
            batch["fold"].to_numpy(),
            batch["label"].to_numpy(),
        )
        for binning_index, (view, edges) in enumerate(binnings):
            bins = [
                np.searchsorted(splits[:-1], features[:, position])
                for position, splits in zip(view.features, edges)
            ]
            yield pa.record_batch(
                {
                    "binning": np.full(len(batch), binning_index, np.int32),
                    "bins": matrix_to_arrow(np.column_stack(bins).astype(np.int32)),
                    "kind": (label + 2 * (fold == view.held_out)).astype(np.int32),
                    "copies": batch["copies"],
                }
            )


def _row_to_block(slot_offsets: Sequence[np.ndarray], row: Row) -> Block:
    _, binning_index, block_index, cells = row
    bins, counts = map(np.array, zip(*cells))
    is_training = counts[:, :2].any(axis=1)
    cell, feature = ((bins > 0) & is_training[:, None]).nonzero()
    entry_cell = np.append(cell, is_training.nonzero())
    entry_slot = np.pad(
        slot_offsets[binning_index][feature] + bins[cell, feature],
        (0, is_training.sum()),
    )
    downcast_bins = bins.astype(np.min_scalar_type(bins.max()))
    return Block(
        binning_index,
        block_index,
        downcast_bins,
        counts[:, :2],
        counts[:, 2:],
        entry_cell,
        entry_slot,
    )
