"""Subtree sums over very large trees, using time-forward processing (Chiang et al., 1995).

Spark sorts the nodes so that children precede their parents, and a task scans them once. Each node
pops its children's totals from a priority queue and pushes its own total for its parent.

The tree is partitioned into connected shards, which are swept in parallel. A second sweep covers
only the roots of inner shards (those with child shards) and sums their descendant shards. A third
propagates those sums up within the inner shards. The roots also form a tree: if there are too many
for one task, they are processed recursively with coarser shards. The number of sweeps is therefore
independent of the tree's depth.
"""

import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from quoteloom.llm.spilling_queue import SpillingPriorityQueue
from quoteloom.operators.groups import left_join_stored_lookup
from quoteloom.settings import MIN_CHUNK_ROWS
from quoteloom.sources.files import Location
from quoteloom.sources.scratch import materialize, create_scratch_folder


def subtree_totals(
    nodes: DataFrame,
    amounts: Sequence[str],
    shardings: Sequence[str],
    queue_capacity: int,
) -> DataFrame:
    """Replace each node's integer ``amounts`` with their sums over its subtree, including itself.

    ``node`` and ``parent`` are binary keys that must sort every child before its parent. Each
    column in ``shardings`` holds the root of the node's connected shard, and ``parent_<column>``
    the root of its parent's shard. Shardings are ordered from finest to coarsest, each nested
    within the next. Adds an ``n_children`` column.
    """
    spark, (finest, *coarser) = nodes.sparkSession, shardings
    sweep = _Sweep(queue_capacity, Location(spark, create_scratch_folder(spark)).uri())
    descendant_cols = {f"{name}_below": name for name in amounts}
    total_exprs = {
        name: expr(f"{name} + coalesce({below_col}, 0)")
        for below_col, name in descendant_cols.items()
    }
    descendant_sums = [
        F.sum(name).alias(below_col) for below_col, name in descendant_cols.items()
    ]

    nodes = nodes.withColumnsRenamed(
        {finest: "shard", f"parent_{finest}": "parent_shard"}
    )
    local_totals = materialize(sweep.within_shards(nodes, amounts))
    roots = local_totals.filter("node = shard")

    # Most shards are leaves, so pre-aggregate them into their parents before sweeping the roots.
    tree_cols = (
        "node",
        "parent_shard AS parent",
        *coarser,
        *(f"parent_{name}" for name in coarser),
    )
    inner_shards = roots.groupBy(col("parent_shard").alias("node")).agg(
        *descendant_sums
    )
    inner_shards = materialize(inner_shards.join(roots.selectExpr(*tree_cols), "node"))
    if coarser and inner_shards.count() > MIN_CHUNK_ROWS.get(spark):
        inner_shards = subtree_totals(
            inner_shards, list(descendant_cols), coarser, queue_capacity
        )
    else:
        inner_shards = inner_shards.withColumnRenamed("parent", "recipient")
        inner_shards = sweep.in_order(
            inner_shards.coalesce(1).sortWithinPartitions("node"), list(descendant_cols)
        )
    inner_shards = materialize(
        inner_shards.selectExpr("node AS shard", "true AS is_inner", *descendant_cols)
    )

    flagged = left_join_stored_lookup(local_totals, inner_shards, "shard", "node")
    child_shard_totals = (
        flagged.filter("node = shard")
        .withColumns(total_exprs)
        .groupBy(col("parent").alias("node"))
        .agg(count("*").alias("n_arrivals"), *descendant_sums)
    )
    inner_shard_nodes = (
        flagged.filter("is_inner")
        .select(local_totals.columns)
        .join(child_shard_totals, "node", "left")
    )
    inner_totals = (
        sweep.within_shards(
            inner_shard_nodes.fillna(0, ["n_arrivals", *descendant_cols]),
            list(descendant_cols),
        )
        .withColumns(total_exprs)
        .withColumn("n_children", expr("n_children + n_arrivals"))
    )
    leaf_totals = flagged.filter("is_inner IS NULL")
    return leaf_totals.select(local_totals.columns).union(
        inner_totals.select(local_totals.columns)
    )


@dataclass(frozen=True)
class _Sweep:
    queue_capacity: int
    spill_folder: str

    def within_shards(self, nodes: DataFrame, amounts: Sequence[str]) -> DataFrame:
        with_recipient = nodes.withColumn(
            "recipient", expr("if(node = shard, NULL, parent)")
        )
        sorted_nodes = with_recipient.repartition("shard").sortWithinPartitions(
            "shard", "node"
        )
        return self.in_order(sorted_nodes, amounts).drop("recipient")

    def in_order(self, nodes: DataFrame, amounts: Sequence[str]) -> DataFrame:
        """Propagate each node's totals to its ``recipient``, counting senders in ``n_children``."""
        nodes = nodes.withColumn("n_children", lit(0).cast("long"))
        return nodes.mapInArrow(
            partial(self._pass_forward, amounts=amounts), nodes.schema
        )

    def _pass_forward(
        self, batches: Iterator[pa.RecordBatch], amounts: Sequence[str]
    ) -> Iterator[pa.RecordBatch]:
        queue = SpillingPriorityQueue(self.queue_capacity, self.spill_folder)
        for batch in batches:
            columns = (
                batch[name].to_pylist() for name in ("node", "recipient", *amounts)
            )
            results = np.zeros((len(batch), 1 + len(amounts)), np.int64)
            for row_index, (node, recipient, *totals) in enumerate(
                zip(*columns, strict=True)
            ):
                n_children = 0
                while (message := queue.least()) and message[0] == node:
                    totals = list(map(operator.add, totals, queue.pop()[1:]))
                    n_children += 1
                if recipient is not None:
                    queue.push((recipient, *totals))
                results[row_index] = n_children, *totals
            updated_columns = dict(
                zip(("n_children", *amounts), results.T, strict=True)
            )
            arrays = [
                updated_columns.get(name, batch[name]) for name in batch.column_names
            ]
            yield pa.record_batch(arrays, schema=batch.schema)
