"""Near-duplicate documents by one-permutation MinHash, banded buckets and star-shaped candidate edges.

1. Each document's distinct word shingles are hashed once. The hash picks a bin and the smallest hash of a bin is kept;
   empty bins copy a full one chosen by a fixed hash of the bin alone (optimal densification), so that equal sets
   agree and similar sets agree in proportion to their similarity.
2. Documents with equal sets form a class; only its smallest id goes on.
3. Bands of bins give buckets. A bucket links its members to two of them instead of to each other: the member that
   meets most others over all buckets, and one chosen by hash. Edges so grow with bucket sizes, not their squares.
4. Links are confirmed on the full sets, and connected classes form a group.
5. Where a bucket still holds several groups, as with documents built on one template, all its pairs between groups are
   compared by their sketches, and on the full sets where these may reach the similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.components import connected_components
from kpiforge.llm.words import mix, slabs, split_words, window_hashes
from kpiforge.session import checkpointed

BINS = 512
BAND_BINS = 8
# Sketches estimate a similarity to within 2 points (standard deviation); a pair so far below the limit isn't looked at further.
MARGIN_PERCENT = 20
# Members of one bucket that a task compares at once; larger buckets are dealt to several tasks.
BLOCK = 500
_BIN_BITS = BINS.bit_length() - 1
# The bin that an empty bin looks at on each try; after these tries it takes the next full one.
_LOOKS = np.random.default_rng(5).integers(0, BINS, (64, BINS))


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's word shingles; a shorter text is one shingle, an empty one has none."""
    found = split_words(texts)
    hashes = found.hashes(fold_case=True)
    runs = [hashes[a:b] for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist())]
    return [np.unique(window_hashes(run, min(words, len(run)))) if len(run) else run for run in runs]


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``BINS`` smallest hashes for each non-empty set."""
    sizes = [len(s) for s in sets]
    hashes = np.concatenate([np.zeros(0, np.uint64), *sets])
    cells = np.repeat(np.arange(len(sets)), sizes) * BINS + (hashes >> np.uint64(64 - _BIN_BITS)).astype(np.int64)
    cells, first = np.unique(cells, return_index=True)  # hashes are sorted, so a cell's first is its smallest
    least, full = np.zeros(len(sets) * BINS, np.uint64), np.zeros(len(sets) * BINS, bool)
    least[cells], full[cells] = hashes[first], True
    least, full = least.reshape(-1, BINS), full.reshape(-1, BINS)
    filled = least.copy()
    rows, bins = np.nonzero(~full)
    for looks in _LOOKS:
        seen = looks[bins]
        hit = full[rows, seen]
        filled[rows[hit], bins[hit]] = least[rows[hit], seen[hit]]
        rows, bins = rows[~hit], bins[~hit]
    for step in range(1, BINS):
        if not len(rows):
            break
        seen = (bins + step) % BINS
        hit = full[rows, seen]
        filled[rows[hit], bins[hit]] = least[rows[hit], seen[hit]]
        rows, bins = rows[~hit], bins[~hit]
    return filled


def _bands(sketch: np.ndarray) -> np.ndarray:
    parts = sketch.reshape(len(sketch), BINS // BAND_BINS, BAND_BINS)
    keys = np.tile(np.arange(1, parts.shape[1] + 1, dtype=np.uint64), (len(sketch), 1))
    for i in range(BAND_BINS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, i])
    return keys


def _sketched(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, set_high, set_low, bands`` for each document."""
    # Smaller sets reach the similarity only when they are equal.
    fewest = percent // (100 - percent) if percent < 100 else None

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slabs(batches):
            sets = shingle_sets(batch.column("text"), words)
            sizes = np.array([len(s) for s in sets])
            high = np.array([s.sum(dtype=np.uint64) for s in sets], dtype=np.uint64)
            low = np.array([mix(s + np.uint64(1)).sum(dtype=np.uint64) for s in sets], dtype=np.uint64)
            large = sizes >= fewest if fewest else np.zeros(len(sets), bool)
            bands = _bands(sketches([s for s, yes in zip(sets, large) if yes]))
            edges = np.append(0, np.cumsum(large * (BINS // BAND_BINS))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.array(high.view(np.int64)), pa.array(low.view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(edges), pa.array(bands.reshape(-1).view(np.int64)))],
                ["doc_id", "n_shingles", "set_high", "set_low", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_high long, set_low long, bands array<long>")


def candidate_edges(members: DataFrame) -> DataFrame:
    """Edges ``hub, doc_id`` from ``members(bucket, doc_id)``: two stars for each bucket of two or more."""
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    shared = checkpointed(members.join(sizes, "bucket"))
    met = shared.groupBy("doc_id").agg(F.sum(F.col("size") - 1).alias("met"))
    centred = (shared.join(met, "doc_id").groupBy("bucket")
               .agg(F.max(F.struct("met", "doc_id"))["doc_id"].alias("central"),
                    F.max(F.struct(F.xxhash64("doc_id", "bucket").alias("draw"), "doc_id"))["doc_id"].alias("drawn")))
    starred = shared.select("bucket", "doc_id").join(centred, "bucket")
    hub = F.explode(F.array_distinct(F.array("central", "drawn"))).alias("hub")
    return (starred.select("doc_id", hub).filter("hub <> doc_id")
            .select(F.greatest("hub", "doc_id").alias("doc_id"), F.least("hub", "doc_id").alias("hub")).distinct())


def _with_shingles(docs: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """``doc_id, shingles`` of the documents in ``nodes(doc_id)``."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slabs(batches):
            sets = shingle_sets(batch.column("text"), words)
            at = np.append(0, np.cumsum([len(s) for s in sets])).astype(np.int32)
            values = np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(at), pa.array(values))], ["doc_id", "shingles"])

    # The documents to compare grow with the corpus, so that they are never broadcast.
    return (docs.select("doc_id", "text").join(nodes.distinct().hint("merge"), "doc_id", "left_semi")
            .mapInArrow(collect, "doc_id long, shingles array<long>"))


def confirmed_links(docs: DataFrame, edges: DataFrame, words: int, percent: int) -> DataFrame:
    """The edges ``a, b`` whose full shingle sets reach ``percent`` of their union."""
    sets = checkpointed(_with_shingles(docs, edges.select("doc_id").union(edges.select("hub")), words))
    both = (edges.join(sets.withColumnRenamed("shingles", "own"), "doc_id")
            .join(sets.select(F.col("doc_id").alias("hub"), F.col("shingles").alias("other")), "hub"))
    common = F.size(F.array_intersect("own", "other"))
    return (both.select(F.col("hub").alias("a"), F.col("doc_id").alias("b"), common.alias("common"),
                        (F.size("own") + F.size("other")).alias("both"))
            .filter(F.col("common") * 100 >= (F.col("both") - F.col("common")) * percent).select("a", "b"))


def links_between_groups(docs: DataFrame, members: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a, b`` that join the groups within each bucket as far as any pair of their members reaches ``percent``.

    ``groups(node, component)`` lacks the documents that are alone.
    """
    least = BINS * (percent - MARGIN_PERCENT) / 100
    grouped = checkpointed(members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                           .select("bucket", "doc_id", F.coalesce("component", "doc_id").alias("component")))
    # The stars have compared the members of a bucket of two.
    mixed = (grouped.groupBy("bucket").agg(F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high"))
             .filter("size > 2 and low < high").select("bucket", F.ceil(F.col("size") / BLOCK).alias("blocks")))
    open_members = checkpointed(grouped.join(mixed, "bucket").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks")))
    placed = (open_members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .select("bucket", "doc_id", "component", "block", F.least("block", "other").alias("first_block"),
                      F.greatest("block", "other").alias("last_block")))

    def link(rows: pa.Table) -> pa.Table:
        ids, group, block = (rows.column(name).to_numpy().copy() for name in ("doc_id", "component", "block"))
        sets = [s.values.to_numpy().view(np.uint64) for s in rows.column("shingles")]
        bins = mix(sketches(sets)).astype(np.uint8)
        one_block = rows.column("first_block")[0] == rows.column("last_block")[0]
        found = []
        for i in range(len(ids) - 1):
            apart = group[i + 1 :] != group[i]
            others = i + 1 + np.flatnonzero(apart if one_block else apart & (block[i + 1 :] != block[i]))
            for j in others[np.count_nonzero(bins[others] == bins[i], axis=1) >= least].tolist():
                if group[i] == group[j]:
                    continue
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if common * 100 >= (len(sets[i]) + len(sets[j]) - common) * percent:
                    found.append((ids[i], ids[j]))
                    group[group == group[j]] = group[i]
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return (placed.join(_with_shingles(docs, open_members.select("doc_id"), words), "doc_id")
            .groupBy("bucket", "first_block", "last_block").applyInArrow(link, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles overlap by ``percent`` of their union or more.

    ``percent`` is 80 or more: there the bands miss a pair in 100,000 at most, and a missed pair matters only if no
    other document connects the two. Every pair that shares a band is compared unless its documents are linked already.

    ``docs`` has a unique, non-null integer ``doc_id`` and ``text``; other columns are ignored. A-Z count as a-z. A text
    shorter than a shingle is one shingle; a null or empty text, or one without words, has none and is alone.

    Returns ``doc_id, n_shingles, component_id`` (the smallest id of the group) and ``kept`` (that id's own row).
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must be from 80 to 100")
    sketched = checkpointed(_sketched(docs, words, percent))
    key = ["set_high", "set_low", "n_shingles"]
    classes = checkpointed(sketched.filter("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("first_id")))
    members = (sketched.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
               .select("doc_id", F.explode("bands").alias("bucket")))
    edges = checkpointed(candidate_edges(members))
    links = checkpointed(confirmed_links(docs, edges, words, percent))
    further = links_between_groups(docs, members, connected_components(links), words, percent)
    groups = connected_components(links.union(further))
    named = (classes.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
             .select(*key, F.coalesce("component", "first_id").alias("component_id")))
    component = F.coalesce("component_id", "doc_id").alias("component_id")
    return (sketched.select("doc_id", *key).join(named, key, "left")
            .select("doc_id", "n_shingles", component, (component == F.col("doc_id")).alias("kept")))
