"""Tests for the prefix trie, compared with a brute-force table of prefixes. All chat turns are synthetic."""

import heapq
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from quoteloom.llm import conversation_trie, time_forward
from quoteloom.llm.conversation_trie import ConversationTrie
from quoteloom.llm.id_digests import hash_id_lists
from quoteloom.llm.reports import summarize_trie
from quoteloom.llm.spilling_queue import SpillingPriorityQueue
from tests.llm import plain
from tests.llm.samples import generate_text, table, with_conflicting_columns
from tests.support import assert_rows_equal, collect_rows


def create_turns_df(spark, rows):
    column_types = {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
    return with_conflicting_columns(table(spark, rows, **column_types))


def generate_branching_conversations() -> dict[int, list[tuple[str, str]]]:
    """Generate conversations that branch at random turns. A third are duplicates of one conversation."""
    rng = random.Random(0)
    conversations = [[("system", "be brief")]]
    for _ in range(120):
        parent = rng.choice(conversations)
        new_turns = [
            (rng.choice(["user", "bot"]), rng.choice(["", "ja", "né"]))
            for _ in range(5)
        ]
        conversations.append(
            parent[: rng.randint(0, 2 * len(parent))] + new_turns[: rng.randint(1, 5)]
        )
    conversations += [conversations[50]] * 60 + [
        [("user", "again")] * 70,
        [("user", "again")] * 45,
    ]
    return dict(
        zip(
            rng.sample(range(-50, 500_000), len(conversations)),
            conversations,
            strict=True,
        )
    )


@pytest.mark.parametrize(
    ("session", "shard_size", "queue_capacity"),
    [("spark", 1_024, 2), ("spark", 5, 1_000), ("cramped", 2, 1)],
)
def test_totals_are_independent_of_sharding(
    request, session, shard_size, queue_capacity
):
    conversations = generate_branching_conversations()
    rows = [
        (conv_id, 3 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    turns_df = create_turns_df(
        request.getfixturevalue(session), random.Random(1).sample(rows, len(rows))
    )
    trie = ConversationTrie.of(
        turns_df, shard_size=shard_size, queue_capacity=queue_capacity
    )

    nodes_df = trie.nodes.drop("node", "parent")
    expected = [
        {c: row[c] for c in nodes_df.columns}
        for row in plain.trie_summary(conversations)
    ]
    assert_rows_equal(collect_rows(nodes_df), expected)
    depths_df = trie.endings.join(trie.nodes.select("node", "depth"), "node").drop(
        "node"
    )
    assert sorted(depths_df.collect()) == sorted(
        (conv_id, len(turns)) for conv_id, turns in conversations.items()
    )


def test_handles_edge_case_rows(spark):
    long_text, (first, second) = generate_text(0, 300_000), sorted(
        "xy", key=plain.sha256
    )
    rows = [
        *[
            (1, 5, "user", long_text),
            (1, None, None, None),
            (10, 0, "", ""),
            (10, 1, "user", long_text),
        ],
        *[(9, 0, "", None), (9, 1, "user", long_text + "!"), (None, 0, "user", "lost")],
        *[
            (2, 0, "user", "x"),
            (2, 0, "user", "y"),
            (2, 0, "bot", "z"),
            (2, 0, "bot", "z"),
        ],
        *[
            (3, 0, "bot", "z"),
            (3, 1, "bot", "z"),
            (3, 2, "user", first),
            (4, 0, "bo", "tz"),
        ],
    ]
    conversations = {
        **dict.fromkeys([1, 10], [("", ""), ("user", long_text)]),
        9: [("", ""), ("user", long_text + "!")],
        2: [("bot", "z"), ("bot", "z"), ("user", first), ("user", second)],
        3: [("bot", "z"), ("bot", "z"), ("user", first)],
        4: [("bo", "tz")],
        **dict.fromkeys([-7, 8], []),
    }
    conv_ids_df = table(spark, zip([8, -7, 8, 1, None]), conv_id=pa.int64())
    actual_df = summarize_trie(create_turns_df(spark, rows), conv_ids_df)
    assert_rows_equal(collect_rows(actual_df), plain.trie_summary(conversations))


def test_empty_input_has_no_nodes_and_empty_conversation_has_only_root(spark):
    assert summarize_trie(create_turns_df(spark, [])).collect() == []
    actual_df = summarize_trie(
        create_turns_df(spark, []), spark.range(1).toDF("conv_id")
    )
    assert collect_rows(actual_df) == plain.trie_summary({0: []})


def test_shard_size_is_bounded_with_shared_prefix_and_long_conversation(spark):
    shared_prefix_df = spark.range(20_000).selectExpr(
        "id div 2", "id % 2", "''", "string(id % 2 * id)"
    )
    long_conversation_df = spark.range(10_000).selectExpr(
        "-1", "id", "''", "'on and on'"
    )
    turns_df = shared_prefix_df.union(long_conversation_df).toDF(
        "conv_id", "turn", "role", "text"
    )
    nodes_df = conversation_trie._build_sharded_nodes(
        conversation_trie._build_node_visits(turns_df, None, lit(1)), 100
    )
    assert nodes_df.groupBy("small_shard").count().agg(F.max("count")).first()[0] <= 100


def test_many_shard_roots_are_aggregated_recursively(cramped, monkeypatch):
    """Pairs of conversations diverge after two turns, so every pair has an inner shard."""
    node_counts = []
    original_subtree_totals = time_forward.subtree_totals

    def subtree_totals_spy(nodes_df, *args):
        node_counts.append(nodes_df.count())
        return original_subtree_totals(nodes_df, *args)

    monkeypatch.setattr(time_forward, "subtree_totals", subtree_totals_spy)
    conversations = {
        i: [("", f"{i // 6}"), ("", f"{i // 2}"), ("", f"{i}")] for i in range(60)
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    nodes_df = ConversationTrie.of(
        create_turns_df(cramped, rows), shard_size=2
    ).nodes.drop("node", "parent")
    expected = [
        {c: row[c] for c in nodes_df.columns}
        for row in plain.trie_summary(conversations)
    ]
    assert_rows_equal(collect_rows(nodes_df), expected)
    assert node_counts == [41, 11]


def test_ids_are_hashed_in_numeric_order_across_blocks(spark):
    ids = range(-3_000_000, 3_000_000, 97)
    ids_df = spark.range(ids.start, ids.stop, ids.step).selectExpr(
        "X'00' AS node", "id"
    )
    actual_df = hash_id_lists(ids_df.repartition(5), "node", "id")
    assert [row.sha256 for row in actual_df.collect()] == [
        plain.sha256(",".join(map(str, ids)))
    ]


def test_queue_preserves_priority_order_after_spilling(tmp_path):
    rng = random.Random(0)
    queue = SpillingPriorityQueue(20, tmp_path.as_uri())
    heap = []
    for step in range(12_000):
        if rng.random() < (0.9 if step < 4_000 else 0.1):
            item = (rng.randbytes(1), step % 3)
            queue.push(item)
            heapq.heappush(heap, item)
        elif heap:
            assert queue.least() == heap[0] and queue.pop() == heapq.heappop(heap)
    assert queue.least() == min(heap, default=None)
    assert len(list(tmp_path.iterdir())) > 64
