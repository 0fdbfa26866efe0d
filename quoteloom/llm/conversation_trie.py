"""Build a prefix trie of conversations to find shared turns and the savings from deduplicating them.

Each node is a distinct prefix of turns. Its ID combines its depth with the XOR of a 128-bit hash of
each turn and its position. The XOR is a running aggregate, so even very long conversations can be
processed in chunks, and no text is shuffled. Node IDs sort in reverse level order.

Subtree totals are computed by ``time_forward``. A new shard starts where the conversation count
drops below a power of ``shard_size``, and every ``shard_size`` levels. This bounds each shard's
branch count and height by that size, even under a first turn that most conversations share. Shard
roots are partitioned the same way using ``shard_size ** 2``, and their roots using
``shard_size ** 4``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    coalesce,
    count,
    expr,
    lag,
    last,
    lead,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    unhex,
    xxhash64,
)

from quoteloom.llm.corpus import text_or_empty
from quoteloom.llm.time_forward import subtree_totals
from quoteloom.operators.chunks import Chunks
from quoteloom.operators.groups import left_join_lookup, with_group_aggregates
from quoteloom.operators.interpolation import with_position
from quoteloom.sources.scratch import freeing_shuffles, materialize

_TURN_ORDER = ("turn", "role", "digest", "copy")
_HASH_HALVES = ("high", "low")

# Maps each shard ID column to the exponent of the shard size that sets its boundaries.
_SHARD_LEVELS = {"small_shard": 1, "middle_shard": 2, "large_shard": 4}

# Parent attributes that are denormalized onto each child node.
_PARENT_COLUMNS = {name: f"parent_{name}" for name in ("conv_id", *_SHARD_LEVELS)}


@dataclass(frozen=True)
class ConversationTrie:
    """The trie's ``nodes``, and each conversation's terminal node in ``endings`` (``conv_id, node``).

    ``nodes`` has the columns ``node, parent, depth``, plus:

    - ``conv_id, parent_conv_id``: the minimum conversation ID for the node and for its parent;
    - ``n_convs``: the number of conversations with this prefix;
    - ``n_children``: the number of child nodes;
    - ``n_leaves``: the number of leaves in the subtree, including the node itself if it is one;
    - ``saved_tokens``: the total size saved in the subtree by storing shared turns only once.
    """

    nodes: DataFrame
    endings: DataFrame

    @classmethod
    def of(
        cls,
        turns: DataFrame,
        conversations: DataFrame | None = None,
        size: Column | None = None,
        shard_size: int = 32,
        queue_capacity: int = 1 << 16,
    ) -> "ConversationTrie":
        """Build the trie from ``conv_id, turn, role, text`` rows.

        ``conversations`` may supply additional ``conv_id`` values; those without turns end at the
        root. ``size`` is an expression for a turn's size and defaults to its UTF-8 byte length.

        Turns are sorted nulls first, with ties broken by role and then by the SHA-256 of the text.
        Duplicate rows count as separate turns. A null role or text is treated as empty, and long
        texts are compared in full. Rows with a null ``conv_id`` and extra columns are ignored. If
        there are no conversations, the trie has no nodes, not even a root. ``shard_size`` and
        ``queue_capacity`` affect only performance.
        """
        if shard_size < 2:
            raise ValueError(f"shard_size must be at least 2, not {shard_size}")
        size = octet_length(text_or_empty()) if size is None else coalesce(size, lit(0))
        with freeing_shuffles(turns.sparkSession):
            visits = materialize(_build_node_visits(turns, conversations, size))
            nodes, band_height = _build_sharded_nodes(visits, shard_size), _band_height(
                shard_size
            )
            if visits.filter(f"depth >= {band_height}").count():
                nodes = _link_across_bands(materialize(nodes), band_height)
            sum_columns = ["n_leaves", "saved_tokens"]
            nodes = subtree_totals(
                nodes, sum_columns, list(_SHARD_LEVELS), queue_capacity
            )
        columns = (
            "node",
            "parent",
            "depth",
            "conv_id",
            "parent_conv_id",
            "n_convs",
            "n_children",
        )
        endings = visits.filter("is_last").select("conv_id", "node")
        return cls(nodes.select(*columns, "n_leaves", "saved_tokens"), endings)


def _build_node_visits(
    turns: DataFrame, conversations: DataFrame | None, size: Column
) -> DataFrame:
    """Return ``conv_id, depth, node, parent, size, is_last`` for each conversation and depth."""
    turns = materialize(
        turns.filter("conv_id IS NOT NULL").select(
            "conv_id",
            "turn",
            text_or_empty("role").alias("role"),
            unhex(sha2(text_or_empty(), 256)).substr(1, 16).alias("digest"),
            monotonically_increasing_id().alias("copy"),
            size.cast("long").alias("size"),
        )
    )
    chunks = Chunks.of(turns, "conv_id", _TURN_ORDER)
    turn_hashes = {
        half: xxhash64(lit(half), "pos", "role", "digest") for half in _HASH_HALVES
    }
    window = chunks.window(*_TURN_ORDER)
    running_xors = {
        f"{half}_so_far": bit_xor(half).over(window) for half in _HASH_HALVES
    }
    rows = chunks.assign(with_position(turns, chunks, _TURN_ORDER)).withColumns(
        turn_hashes
    )
    rows = chunks.carry(
        rows.withColumns(running_xors | {"next_pos": lead("pos").over(window)}),
        {half: bit_xor(half) for half in _HASH_HALVES},
        {
            f"{half}_before": bit_xor(half).over(chunks.earlier())
            for half in _HASH_HALVES
        }
        | {"next_chunk": F.min("chunk").over(chunks.later())},
    )
    prefix_hashes = {
        half: f"coalesce({half}_before, 0) ^ {half}_so_far" for half in _HASH_HALVES
    }
    non_root_visits = rows.selectExpr(
        "conv_id",
        "bigint(pos + 1) AS depth",
        f"{_node_id_sql('pos + 1', *prefix_hashes.values())} AS node",
        f"{_node_id_sql('pos', *(f'{sql} ^ {half}' for half, sql in prefix_hashes.items()))} AS parent",
        "size",
        "next_pos IS NULL AND next_chunk IS NULL AS is_last",
    )

    conv_ids = turns.selectExpr("conv_id", "false AS is_last")
    if conversations is not None:
        conv_ids = conv_ids.union(conversations.selectExpr("conv_id", "true").dropna())
    root_visits = conv_ids.groupBy("conv_id").agg(bool_and("is_last").alias("is_last"))
    root = _node_id_sql("0", "0", "0")
    return non_root_visits.union(
        root_visits.selectExpr("conv_id", "0", root, "NULL", "0", "is_last")
    )


def _node_id_sql(depth: str, high: str, low: str) -> str:
    """Return the SQL expression for a binary node ID. Deeper nodes sort first."""
    hex_parts = (
        f"lpad(hex(bigint({value})), 16, '0')" for value in (f"~({depth})", high, low)
    )
    return f"unhex(concat({', '.join(hex_parts)}))"


def _band_height(shard_size: int) -> int:
    """Return the depth interval at which the boundaries of all shard levels align."""
    return shard_size ** max(_SHARD_LEVELS.values())


def _build_sharded_nodes(visits: DataFrame, shard_size: int) -> DataFrame:
    """Return one row per node with its shard IDs, its parent's, and its own share of the totals.

    A conversation that visits a node also visits all its ancestors, so a window over any one such
    conversation provides these values without a join. The window is partitioned by depth band, so
    the first node of each band gets no parent attributes here.
    """
    aggregates = {
        "n_convs": count("*"),
        "least_member": F.min("conv_id"),
        "is_leaf": bool_and("is_last"),
    }
    shard_roots = {
        name: expr(
            f"""CASE WHEN depth % {shard_size**power} = 0
                                OR tier div {power} <> parent_tier div {power} THEN node END"""
        )
        for name, power in _SHARD_LEVELS.items()
    }
    height = _band_height(shard_size)
    window = Window.partitionBy("conv_id", "band").orderBy("depth")
    ancestors = window.rowsBetween(Window.unboundedPreceding, -1)
    lag_columns = {"parent_tier": "tier", "parent_conv_id": "least_member"}
    return (
        with_group_aggregates(visits, "node", "conv_id", aggregates)
        .selectExpr(
            "*",
            f"floor(log({shard_size}, n_convs)) AS tier",
            f"depth div {height} AS band",
        )
        .withColumns(
            {name: lag(column).over(window) for name, column in lag_columns.items()}
        )
        .withColumns(shard_roots)
        .withColumns(
            {
                _PARENT_COLUMNS[name]: last(name, True).over(ancestors)
                for name in shard_roots
            }
        )
        .withColumns(
            {name: coalesce(name, _PARENT_COLUMNS[name]) for name in shard_roots}
        )
        .filter("conv_id = least_member")
        .selectExpr(
            "node",
            "parent",
            *_PARENT_COLUMNS,
            *_PARENT_COLUMNS.values(),
            "depth",
            "n_convs",
            "bigint(is_leaf) AS n_leaves",
            "(n_convs - 1) * size AS saved_tokens",
        )
    )


def _link_across_bands(nodes: DataFrame, height: int) -> DataFrame:
    """Fill in parent attributes for each band's first level from the previous band's last level."""
    parents = nodes.filter(f"(depth + 1) % {height} = 0").selectExpr(
        "node AS parent", *_PARENT_COLUMNS
    )
    children = nodes.filter(f"depth % {height} = 0").drop(*_PARENT_COLUMNS.values())
    linked = left_join_lookup(
        children, parents.withColumnsRenamed(_PARENT_COLUMNS), "parent", "node"
    )
    return nodes.filter(f"depth % {height} > 0").unionByName(linked)
