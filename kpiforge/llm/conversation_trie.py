"""Conversations that begin alike, joined into a prefix trie with totals over every subtree.

Each distinct beginning of a conversation is a node, told apart by hashes over its turns and their places. Totals over
subtrees come from a centroid decomposition of the parent edges: a component of the trie is split at the node that leaves
no piece with more than half of its weight, the total at and below that node is added to each node on the path from it to
the component's top, and the pieces are split in turn. A node meets each of its descendants exactly once this way, and the
number of rounds follows the logarithm of the trie's size, however long or wide it is. Components that outgrow a task are
split with joins, all at once in each round; the others in tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.ordering import in_order, running
from kpiforge.session import checkpointed

# Nodes of a component that one task splits.
TASK_NODES = 10_000
_KEY = ["depth", "high", "low"]
_VALUES = ["n_leaves", "saved_tokens"]


def conversation_steps(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id, depth, n_turns, high, low, parent_high, parent_low, n_bytes`` for each beginning of each conversation.

    ``high, low`` are hashes of the first ``depth`` turns; depth 0 is the empty beginning.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    slim = turns.filter("conv_id IS NOT NULL").select(
        conv_id, "turn", F.xxhash64(role, text).alias("high"), F.xxhash64(F.lit("low"), role, text).alias("low"),
        F.octet_length(text).cast("long").alias("n_bytes"), F.lit(1).cast("long").alias("depth"))
    order = ["turn", "high", "low"]
    placed = running(in_order(slim, ["conv_id", *order]), ["depth"], ["conv_id"], order)
    own = placed.select("conv_id", "slot", "depth", F.col("depth_total").alias("n_turns"), "n_bytes",
                        *[F.xxhash64("depth", name).alias(name) for name in ("high", "low")],
                        *[F.xxhash64("depth", name).alias(f"own_{name}") for name in ("high", "low")])
    # Exclusive or over hashes that contain the place tells sequences apart and can be summed in any grouping.
    prefixes = running(own, ["high", "low"], ["conv_id"], ["depth"], F.bit_xor, Column.bitwiseXOR)
    steps = prefixes.select("conv_id", "depth", "n_turns", "high", "low",
                            *[F.col(name).bitwiseXOR(F.col(f"own_{name}")).alias(f"parent_{name}") for name in ("high", "low")],
                            "n_bytes")
    counted = placed.groupBy("conv_id").agg(F.count("*").alias("n_turns"))
    every = conversations.filter("conv_id IS NOT NULL").select(conv_id).union(slim.select("conv_id")).distinct()
    none = F.lit(None).cast("long")
    zero = F.lit(0).cast("long")
    tops = every.join(counted, "conv_id", "left").select(
        "conv_id", zero.alias("depth"), F.coalesce("n_turns", zero).alias("n_turns"), zero.alias("high"), zero.alias("low"),
        none.alias("parent_high"), none.alias("parent_low"), zero.alias("n_bytes"))
    return checkpointed(steps.union(tops))


def ends_digests(steps: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids, in order, of the conversations that end at each node.

    Sorted ids stream through the digest, so that a node where very many conversations end takes no more memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for *key, conv in zip(*[column.to_pylist() for column in batch.columns]):
                if key != node:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = key, hashlib.sha256(str(conv).encode())
                else:
                    state.update(f",{conv}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*done))], [*_KEY, "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, state.hexdigest())], [*_KEY, "ends_sha256"])

    return (steps.filter("depth = n_turns").select(*_KEY, "conv_id").repartition(*_KEY).sortWithinPartitions(*_KEY, "conv_id")
            .mapInArrow(digest, "depth long, high long, low long, ends_sha256 string"))


def split_component(parents: list[int], weights: list[int], values: list[list[int]]) -> list[list[int]]:
    """Totals of ``values`` over the subtree of each node, by centroid decomposition.

    ``parents`` stand before their children; the top of a tree has -1. A node's weight is that of its whole subtree and
    exceeds each child's.
    """
    totals, weights = [[0] * len(row) for row in values], list(weights)
    trees: dict[int, list[int]] = {}
    top_of = []
    for node, parent in enumerate(parents):
        top_of.append(node if parent < 0 else top_of[parent])
        trees.setdefault(top_of[node], []).append(node)
    waiting = list(trees.values())
    while waiting:
        part = waiting.pop()
        top = part[0]
        centre = min((node for node in part if 2 * weights[node] >= weights[top]), key=weights.__getitem__)
        total, above, piece_of, pieces = list(values[centre]), [], {}, {}
        for node in part:
            if parents[node] == centre:
                piece_of[node] = node
            elif parents[node] in piece_of:
                piece_of[node] = piece_of[parents[node]]
            else:
                if node != centre:
                    above.append(node)
                continue
            pieces.setdefault(piece_of[node], []).append(node)
            total = [a + b for a, b in zip(total, values[node])]
        waiting += filter(None, [above, *pieces.values()])
        node = centre
        while True:
            totals[node] = [a + b for a, b in zip(totals[node], total)]
            if node == top:
                break
            node = parents[node]
            weights[node] -= weights[centre]
    return totals


def _split_in_tasks(nodes: DataFrame, task_nodes: int) -> DataFrame:
    """Totals within each component ``part``; small components share a task."""

    def split(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("depth")
        ids = list(zip(*[rows.column(name).to_pylist() for name in ("part", "conv_id", "depth")]))
        place = {node: i for i, node in enumerate(ids)}
        parents = [place.get((part, parent, depth - 1), -1)
                   for (part, _, depth), parent in zip(ids, rows.column("parent_conv_id").to_pylist())]
        values = [list(row) for row in zip(*[rows.column(name).to_pylist() for name in _VALUES])]
        totals = split_component(parents, rows.column("weight").to_pylist(), values)
        return pa.table([rows.column("conv_id"), rows.column("depth"), *map(pa.array, zip(*totals))], ["conv_id", "depth", *_VALUES])

    tasks = -(-nodes.count() // task_nodes)
    named = nodes.withColumns({"part": F.concat_ws("/", "part.conv_id", "part.depth"),
                               "task": F.pmod(F.xxhash64("part"), F.lit(max(1, tasks)))})
    return named.groupBy("task").applyInArrow(split, "conv_id long, depth long, n_leaves long, saved_tokens long")


def subtree_totals(nodes: DataFrame, steps: DataFrame, task_nodes: int = TASK_NODES) -> DataFrame:
    """Sums of ``n_leaves`` and ``saved_tokens`` over the subtree of each node, as ``conv_id, depth`` and these.

    ``nodes`` has ``conv_id, depth`` (together unique), ``parent_conv_id``, its ``weight`` (of the whole subtree), both values and
    ``part``, the component: at first the same for all nodes, with a depth of 0, and later named for its top.
    """
    added, paths = [], None
    while True:
        large = nodes.groupBy("part").agg(F.count("*").alias("n"), F.max("weight").alias("all")).filter(F.col("n") > task_nodes)
        # The deepest node that holds at least half of a component's weight.
        centres = checkpointed(nodes.join(large, "part").filter("2 * weight >= all").groupBy("part")
                               .agg(F.min_by(F.struct("conv_id", "depth", "weight", *_VALUES), "weight").alias("centre"))
                               .select(F.col("part").alias("of"), "centre"))
        if centres.isEmpty():
            break
        if paths is None:  # each conversation's way from the top, by the smallest conversation at each node
            keyed = steps.select(F.col("conv_id").alias("member"), *_KEY)
            paths = checkpointed(keyed.join(nodes.select("conv_id", "parent_conv_id", *_KEY), _KEY).drop("high", "low"))
        below = paths.join(centres, (F.col("parent_conv_id") == F.col("centre.conv_id")) & (F.col("depth") == F.col("centre.depth") + 1))
        below = below.select("member", "of", "depth", F.struct("conv_id", "depth").alias("piece"))
        moved = nodes.alias("n").join(below.alias("b"), (F.col("n.conv_id") == F.col("member")) & (F.col("part") == F.col("of"))
                                      & (F.col("n.depth") >= F.col("b.depth")), "left").select("n.*", "piece")
        moved = checkpointed(moved)
        sums = moved.filter("piece IS NOT NULL").groupBy("part").agg(*[F.sum(value).alias(value) for value in _VALUES])
        totals = centres.join(sums, (F.col("part") == F.col("of")), "left").select(
            "of", "centre", *[(F.col(f"centre.{value}") + F.coalesce(value, F.lit(0))).alias(value) for value in _VALUES])
        lifted = checkpointed(paths.join(totals, (F.col("member") == F.col("centre.conv_id")) & (F.col("depth") <= F.col("centre.depth"))
                                         & (F.col("depth") >= F.col("of.depth")))
                              .select("conv_id", "depth", *_VALUES, F.col("centre.weight").alias("less"),
                                      (F.col("depth") == F.col("centre.depth")).alias("is_centre")))
        added.append(lifted.select("conv_id", "depth", *_VALUES))
        nodes = checkpointed(moved.join(lifted.select("conv_id", "depth", "less", "is_centre"), ["conv_id", "depth"], "left")
                             .filter("is_centre IS NULL OR NOT is_centre")
                             .withColumns({"weight": F.col("weight") - F.coalesce("less", F.lit(0)),
                                           "part": F.coalesce("piece", "part")})
                             .drop("piece", "less", "is_centre"))
    totals = _split_in_tasks(nodes, task_nodes)
    for part in added:
        totals = totals.union(part)
    return totals.groupBy("conv_id", "depth").agg(*[F.sum(value).alias(value) for value in _VALUES])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, task_nodes: int = TASK_NODES) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``, the empty one included.

    ``turns`` has an integer ``conv_id``, ``turn`` (a null comes first), ``role`` and ``text`` (a null is empty); other columns
    are ignored. Turns with equal numbers follow an order of their contents; repeated rows are turns of their own. Rows
    without a ``conv_id`` belong to no conversation and are left out. ``conversations(conv_id)`` may name further ones that
    have no turns. Without conversations there are no rows.

    Returns ``conv_id`` (the smallest that begins so), ``depth`` (turns so far), ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` (nodes without children in the subtree), ``saved_tokens`` (bytes that need no second encoding: over the subtree,
    those of each node's last text times its further conversations) and ``ends_sha256`` (of the conversations that end here).
    """
    conversations = turns if conversations is None else conversations
    steps = conversation_steps(turns, conversations)
    found = checkpointed(steps.groupBy(*_KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("n_bytes").alias("n_bytes"),
        F.max("parent_high").alias("parent_high"), F.max("parent_low").alias("parent_low"),
        F.sum(F.col("n_turns") - F.col("depth") + 1).alias("weight")))
    parents = found.select((F.col("depth") + 1).alias("depth"), F.col("high").alias("parent_high"), F.col("low").alias("parent_low"),
                           F.col("conv_id").alias("parent_conv_id"))
    joined = found.join(parents, ["depth", "parent_high", "parent_low"], "left").drop("parent_high", "parent_low")
    children = (found.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_high").alias("high"),
                                                  F.col("parent_low").alias("low")).agg(F.count("*").alias("n_children")))
    n_children = F.coalesce("n_children", F.lit(0).cast("long"))
    whole = F.struct(*[F.lit(0).cast("long").alias(name) for name in ("conv_id", "depth")])
    nodes = checkpointed(joined.join(children, _KEY, "left").join(ends_digests(steps), _KEY, "left").withColumns({
        "n_children": n_children, "n_leaves": (n_children == 0).cast("long"),
        "saved_tokens": (F.col("n_convs") - 1) * F.col("n_bytes"), "ends_sha256": F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)),
        "part": whole}))
    totals = subtree_totals(nodes.select("conv_id", "parent_conv_id", *_KEY, "weight", "part", *_VALUES), steps, task_nodes)
    return nodes.drop(*_VALUES).join(totals, ["conv_id", "depth"]).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *_VALUES, "ends_sha256")
