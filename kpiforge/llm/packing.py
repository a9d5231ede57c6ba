"""Packing of documents into training windows with a controlled mixture of sources.

Every source has a queue of documents. Each turn hands a window one quantum of tokens from the source with the
largest deficit against its share (deficit round-robin). A source with share ``w`` owes its ``k``-th quantum when
``w * t`` reaches ``k + 1/2`` quanta, so sorting all quanta by that time gives the whole schedule: deficits carry
over from window to window and between partitions without any task seeing the stream of another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.llm.vocabularies import byte_level_ids
from kpiforge.llm.words import slabs, text_bytes
from kpiforge.session import checkpointed, new_run_dir

# Slots into which a queue is dealt for running totals: only totals of slots are ever summed in one task.
QUEUE_SLOTS = 1024
MAX_SCHEDULE_SLOTS = 65_536
QUANTA_PER_SLOT = 16_384


def tokenized(docs: DataFrame, ranks: str, end_id: int, source_column: str = "source") -> DataFrame:
    """Token ids of each document with ``end_id`` appended: ``doc_id, source, n_tokens, ids`` (16-bit, little-endian)."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slabs(batches):
            ids, at = byte_level_ids(*text_bytes(batch.column("text")), ranks)
            ends = np.insert(ids, at[1:], end_id).astype("<u2")
            offsets = at + np.arange(len(at))
            packed = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), batch.num_rows, [None, pa.py_buffer(2 * offsets), pa.py_buffer(ends)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"), pa.array(np.diff(offsets)), packed.cast(pa.binary())],
                ["doc_id", "source", "n_tokens", "ids"])

    source = F.coalesce(F.col(source_column).cast("string"), F.lit("")).alias("source")
    return docs.select("doc_id", source, "text").mapInArrow(encode, f"doc_id {kind}, source string, n_tokens long, ids binary")


def running_total(rows: DataFrame, value: str, queue: list[str], slot: str, order: list[str], into: str) -> DataFrame:
    """Sum of ``value`` over all earlier rows of the same queue, where rows are ordered by slot and then ``order``.

    Slots are summed first and rows only within their slot, so that no task holds a whole queue.
    """
    totals = rows.groupBy(*queue, slot).agg(F.sum(value).alias("slot_total"))
    earlier = Window.partitionBy(*queue).orderBy(slot).rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(*queue, slot, F.coalesce(F.sum("slot_total").over(earlier), F.lit(0)).alias("slot_base"))
    within = Window.partitionBy(*queue, slot).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(bases, [*queue, slot])
            .withColumn(into, F.col("slot_base") + F.coalesce(F.sum(value).over(within), F.lit(0)))
            .drop("slot_base", slot))


def _spans(start: Column, length: Column, size: int) -> Column:
    """The multiples of ``size`` that a run of tokens touches."""
    return F.explode(F.sequence(F.floor(start / size), F.floor((start + length - 1) / size)))


def schedule(documents: DataFrame, window: int, quantum: int, shares: dict[str, float] | None) -> DataFrame:
    """Places of all documents: ``row, start, length, sequence_id, offset``.

    ``documents`` has ``row, source, n_tokens``.
    """
    queued = running_total(documents.withColumn("slot", F.pmod(F.xxhash64("row"), F.lit(QUEUE_SLOTS))), "n_tokens",
                           ["source"], "slot", ["row"], "at")
    stock = documents.groupBy("source").agg(F.sum("n_tokens").alias("stock"))
    if shares:
        given = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])
        stock = stock.withColumn("share", F.coalesce(F.try_element_at(given, F.col("source")), F.lit(min(shares.values()))))
    else:
        stock = stock.withColumn("share", F.col("stock").cast("double"))
    stock = checkpointed(stock.withColumn("lasts", F.col("stock") / F.col("share")))
    last, total = stock.agg(F.max("lasts"), F.sum("stock")).first()
    slots = int(min(MAX_SCHEDULE_SLOTS, max(1, (total or 0) // (quantum * QUANTA_PER_SLOT))))

    turn = _spans(F.col("at"), F.col("n_tokens"), quantum).alias("turn")
    cuts = queued.select("row", "source", "at", "n_tokens", turn)
    first = F.greatest("at", F.col("turn") * quantum)
    until = F.least(F.col("at") + F.col("n_tokens"), (F.col("turn") + 1) * quantum)
    cuts = cuts.select("row", "source", "turn", first.alias("queue_at"), (first - F.col("at")).alias("start"),
                       (until - first).alias("length"))
    due = (F.col("turn") + 0.5) * quantum / F.col("share")
    turns = (cuts.groupBy("source", "turn").agg(F.sum("length").alias("tokens"))
             .join(stock.select("source", "share"), "source")
             .withColumn("due", due)
             .withColumn("slot", F.least(F.floor(F.col("due") / F.lit(last or 1.0) * slots), F.lit(slots)))
             .withColumn("all", F.lit(0)))
    turns = running_total(turns, "tokens", ["all"], "slot", ["due", "source"], "turn_at")
    placed = (cuts.join(turns.select("source", "turn", "turn_at"), ["source", "turn"])
              .withColumn("position", F.col("turn_at") + F.col("queue_at") - F.col("turn") * quantum))
    # A quantum after a source's short last one can straddle two windows.
    placed = placed.withColumn("sequence_id", _spans(F.col("position"), F.col("length"), window))
    first = F.greatest("position", F.col("sequence_id") * window)
    until = F.least(F.col("position") + F.col("length"), (F.col("sequence_id") + 1) * window)
    skipped = first - F.col("position")
    pieces = (placed.withColumns({"start": F.col("start") + skipped, "queue_at": F.col("queue_at") + skipped,
                                  "length": until - first})
              .groupBy("row", "sequence_id", "source")
              .agg(F.min("start").alias("start"), F.sum("length").alias("length"), F.min("queue_at").alias("queue_at")))
    # Within a window, each source's tokens stand together in queue order.
    before = (Window.partitionBy("sequence_id").orderBy("source", "queue_at")
              .rowsBetween(Window.unboundedPreceding, -1))
    return pieces.select("row", "start", "length", "sequence_id",
                         F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))


def pack_documents(docs: DataFrame, ranks: str, window: int = 2048, end_id: int = 1, quantum: int = 256,
                   shares: dict[str, float] | None = None) -> DataFrame:
    """Fill windows of ``window`` tokens with pieces of all documents; only the last window can be short.

    ``ranks`` is a byte-level vocabulary file (under 65,536 ids) readable on every executor. ``shares`` are the
    sources' target proportions of tokens; by default they are the corpus' own, so that all sources last until the
    end. A source without a given share takes the smallest one; when a source runs dry, the others fill its part.

    Returns one row per piece: ``doc_id, start, length, ids`` (32-bit little-endian), ``doc_tokens, sequence_id,
    offset, source``. A null or empty text is its end token alone; rows with a repeated id are packed each on its
    own; a null source is the source ``""``; other columns are ignored; an empty table gives no pieces.
    """
    folder = new_run_dir(docs.sparkSession, "packing")
    tokenized(docs, ranks, end_id).withColumn("row", F.monotonically_increasing_id()).write.option(
        "compression", "zstd").parquet(folder)
    documents = docs.sparkSession.read.parquet(folder)
    places = schedule(documents.select("row", "source", "n_tokens"), window, quantum, shares)
    plans = places.groupBy("row").agg(F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("places"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.compute.list_value_length(batch.column("places"))
            owner = np.repeat(np.arange(batch.num_rows), sizes.to_numpy(zero_copy_only=False))
            places = batch.column("places").flatten()
            start, length = (places.field(i).to_numpy() for i in (0, 1))
            wide = [np.frombuffer(ids.as_buffer(), "<u2").astype("<u4").tobytes() for ids in batch.column("ids")]
            ids = [wide[d][4 * a : 4 * (a + n)] for d, a, n in zip(owner.tolist(), start.tolist(), length.tolist())]
            repeated = batch.select(["doc_id", "n_tokens", "source"]).take(pa.array(owner))
            yield pa.RecordBatch.from_arrays(
                [repeated.column(0), places.field(0), places.field(1), pa.array(ids, pa.binary()), repeated.column(1),
                 places.field(2), places.field(3), repeated.column(2)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "source"])

    return (documents.join(plans, "row").select("doc_id", "n_tokens", "source", "ids", "places")
            .mapInArrow(cut, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, "
                             "sequence_id long, offset long, source string"))
