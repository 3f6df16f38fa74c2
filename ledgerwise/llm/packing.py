"""Packing of tokenized documents into training sequences at a controlled mixture of sources.

Every source is a queue of tokens.  Queues are served in turns of ``quantum`` tokens; the turn
``j`` of a queue with ``n`` turns falls due at ``(j + 0.5) / n`` of the whole run, which is what
a deficit round-robin gives when each queue's deficit is carried from window to window: at any
point, in any window, a source is at most about a turn away from its share.  Since a turn's time
follows from its place in the queue alone, tasks agree on the schedule without passing deficits
along.  What a queue has left after its full turns is cut into powers of two and placed by
falling size, so no turn crosses the end of a window and only the last window has padding.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.llm.components import stored
from ledgerwise.llm.settings import tokenizer_path
from ledgerwise.llm.tokens import (
    LATIN, SPACED, PieceCache, byte_level_encoder, digest, in_batches, load, read_tokenizer, text_rows)
from ledgerwise.session import new_work_dir, passing_work_dirs

_QUEUED = pa.schema([("doc_id", pa.int64()), ("source", pa.string()), ("task", pa.int64()), ("place", pa.int64()),
                     ("doc_tokens", pa.int64()), ("ids", pa.binary())])
_CUT = pa.schema([("doc_id", pa.int64()), ("source", pa.string()), ("start", pa.int64()), ("length", pa.int64()),
                  ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()), ("size", pa.int64()), ("due", pa.float64()),
                  ("place", pa.int64()), ("ids", pa.binary())])
_SQL = {pa.int64(): "long", pa.string(): "string", pa.float64(): "double", pa.binary(): "binary"}


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {_SQL[f.type]}" for f in schema)


def encoded(text: str, cache: PieceCache) -> list:
    """What the cache's encoder gives for a whole text, in parts.

    It is quicker on a whole Latin text than looking up the pieces; other texts go by pieces."""
    return cache.encode([text]) if LATIN.fullmatch(text) else cache.of(SPACED.findall(text))


def _queued(shared, version: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, task, held = load(shared.value), TaskContext.get().partitionId(), {}
        kind = "<u2" if max(tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"

        def encoder():
            encode = byte_level_encoder(shared.value)
            return lambda pieces: [array("H" if kind == "<u2" else "I", ids).tobytes() for ids in encode(pieces)]

        cache = PieceCache.shared(("ids", version, kind), encoder)
        end, width = np.array([end_id], dtype=kind).tobytes(), int(kind[-1])

        def rows():
            for doc_id, source, text in text_rows(batches):
                ids = b"".join(encoded(text or "", cache)) + end
                place = held.get(source, 0)
                held[source] = place + len(ids) // width
                yield doc_id, source, task, place, len(ids) // width, ids

        yield from in_batches(rows(), _QUEUED, lambda row: len(row[5]) + 64)
    return run


def turns(total: int, quantum: int) -> np.ndarray:
    """Where the turns of a queue of ``total`` tokens after its full turns begin, and its end."""
    begins = [total // quantum * quantum]
    for size in (1 << b for b in reversed(range(quantum.bit_length() - 1))):
        if total % quantum & size:
            begins.append(begins[-1] + size)
    return np.array(begins, dtype=np.int64)


def cut_points(place: int, length: int, total: int, quantum: int) -> np.ndarray:
    """Borders of the turns that a document takes part in, from its first token to its end."""
    inner = np.arange(place // quantum + 1, min(place + length, total // quantum * quantum) // quantum + 1) * quantum
    inner = np.union1d(inner, turns(total, quantum))
    return np.concatenate(([place], inner[(inner > place) & (inner < place + length)], [place + length]))


def _cut(quantum: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for doc_id, source, place, n, ids, total in text_rows(batches):
                width = len(ids) // n
                full, points = total // quantum, cut_points(place, n, total, quantum).tolist()
                for at, to in zip(points, points[1:]):
                    turn = at // quantum
                    if turn < full:
                        size, due = quantum, (turn + 0.5) / full
                    else:
                        size, due = _turn_size(total % quantum, at - full * quantum), 0.0
                    piece = ids[width * (at - place):width * (to - place)]
                    yield (doc_id, source, at - place, to - at, zlib.crc32(_wide(piece, to - at)), n, size, due, at,
                           piece if with_ids else None)

        yield from in_batches(rows(), _CUT, lambda row: 100 + 4 * row[3] * with_ids)
    return run


def _wide(ids: bytes, n: int) -> bytes:
    """``n`` ids of 16 or 32 bits as 32-bit ones."""
    return ids if len(ids) == 4 * n else np.frombuffer(ids, dtype="<u2").astype("<u4").tobytes()


def _widened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with their last column, the ids, in 32 bits."""
    for batch in batches:
        ids = map(_wide, batch.column("ids").to_pylist(), batch.column("length").to_pylist())
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(ids, pa.binary())], names=batch.schema.names)


def _turn_size(rest: int, offset: int) -> int:
    """Size of the turn that holds ``offset``, when ``rest`` tokens are cut into falling powers of two."""
    for bit in reversed(range(rest.bit_length())):
        if rest >> bit & 1:
            if offset < 1 << bit:
                return 1 << bit
            offset -= 1 << bit
    raise ValueError("offset beyond the rest")


def _cut_queues(docs: DataFrame, shared, version: str, end_id: int, quantum: int, with_ids: bool, path: str) -> None:
    """Tokenize all documents, queue them by source and write the pieces that turns cut them into to ``path``."""
    queued = stored(docs.select("doc_id", F.col("source").cast("string").alias("source"), "text")
                    .mapInArrow(_queued(shared, version, end_id), _ddl(_QUEUED)), "queued-tokens")

    # Where each task's share of a queue begins; a row per source and task.
    shares = queued.groupBy("source", "task").agg(F.sum("doc_tokens").alias("n"))
    queue = Window.partitionBy("source")
    shares = shares.select(
        F.col("source").alias("queue"), F.col("task").alias("part"), F.sum("n").over(queue).alias("total"),
        (F.sum("n").over(queue.orderBy("task").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")).alias("before"))
    placed = queued.join(shares, F.equal_null("source", "queue") & (F.col("task") == F.col("part")))
    pieces = placed.select("doc_id", "source", (F.col("place") + F.col("before")).alias("place"), "doc_tokens", "ids",
                           "total").mapInArrow(_cut(quantum, with_ids), _ddl(_CUT))

    tokens = queued.agg(F.coalesce(F.sum("doc_tokens"), F.lit(0))).first()[0]
    spans = int(np.sqrt(tokens / quantum)) + 1
    pieces.withColumn("span", F.floor(F.col("due") * spans)).write.parquet(path)


def pack(docs: DataFrame, tokenizer_file: str, window: int = 1024, quantum: int = 128, end_id: int = 0,
         with_ids: bool = True) -> DataFrame:
    """Pack all documents into sequences of ``window`` tokens, each close to the sources' shares.

    ``docs`` has ``doc_id``, ``text`` and ``source``; ``quantum`` is a power of two that divides
    ``window``.  A document's ids are those of its whole text plus ``end_id``; a null text is
    empty.  A null source is a queue of its own.  Returns one row per piece of a document:
    ``doc_id``, ``start``, ``length``, ``ids_crc32`` (of little-endian unsigned 32-bit ids),
    ``doc_tokens``, ``sequence_id``, ``offset``, ``source`` and, if asked for, ``ids`` in that
    form.  Each id lies in one piece and sequences have no gaps; only the last may be short.
    """
    if quantum & (quantum - 1) or window % quantum:
        raise ValueError("quantum must be a power of two that divides window")
    source = read_tokenizer(tokenizer_file)
    shared = docs.sparkSession.sparkContext.broadcast(source)
    spark, cut = docs.sparkSession, new_work_dir(docs.sparkSession, "cut-pieces")
    with passing_work_dirs(spark):
        _cut_queues(docs, shared, digest(source), end_id, quantum, with_ids, cut)
    pieces = spark.read.schema(f"{_ddl(_CUT)}, span long").parquet(cut)

    # Positions: running sums within spans of the schedule, after the spans before them.
    before = pieces.groupBy("size", "span").agg(F.sum("length").alias("n"))
    order = Window.orderBy(F.desc("size"), "span").rowsBetween(Window.unboundedPreceding, 0)
    before = before.select("size", "span", (F.sum("n").over(order) - F.col("n")).alias("before"))
    inside = (Window.partitionBy("size", "span").orderBy("due", "source", "place")
              .rowsBetween(Window.unboundedPreceding, 0))
    at = F.col("before") + F.col("inside") - F.col("length")
    out = (pieces.withColumn("inside", F.sum("length").over(inside)).join(before, ["size", "span"])
           .select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                   F.floor(at / window).alias("sequence_id"), (at % window).alias("offset"), "source", "ids"))
    return out.mapInArrow(_widened, out.schema) if with_ids else out.drop("ids")


def packed_documents(spark, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack(docs, tokenizer_file or tokenizer_path("byte_bpe_50k.json"), with_ids=False)
