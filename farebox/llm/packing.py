"""Pack tokenized documents into fixed-length training sequences with little padding."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.tokens import word_encoder

PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")
_ROWS_OUT = 5_000


class Sequence:
    """A sequence being filled: pieces of (doc_id, start, ids, doc_tokens) and their total."""

    __slots__ = ("pieces", "filled")

    def __init__(self) -> None:
        self.pieces: list[tuple] = []
        self.filled = 0

    def add(self, piece: tuple) -> None:
        self.pieces.append(piece)
        self.filled += len(piece[2])


class SumOfSquaresPacker:
    """Places pieces online so that the squared counts of half-filled sequences stay small.

    ``levels[h]`` counts the open sequences filled up to h.  Many sequences at
    one level mean that no single later piece completes them, so each piece
    goes where the sum of the squared counts ends up smallest; completing a
    sequence lowers it most.
    """

    def __init__(self, size: int) -> None:
        self.size = size
        self.levels = np.zeros(size + 1, np.int64)
        self.open: dict[int, list[Sequence]] = {}

    def place(self, piece: tuple) -> Sequence | None:
        """Put a piece of less than a whole sequence; return its sequence if that is now full."""
        n = len(piece[2])
        # Moving one sequence from level h to h + n changes the sum by
        # 2 * (levels[h + n] - levels[h] + 1); a new or completed one by half of that.
        change = 2 * (self.levels[n:] - self.levels[:self.size - n + 1] + 1)
        change[-1] = 1 - 2 * self.levels[self.size - n]
        change[self.levels[:self.size - n + 1] == 0] = np.iinfo(np.int64).max
        change[0] = 2 * self.levels[n] + 1
        level = int(np.argmin(change))
        if level:
            sequence = self.open[level].pop()
            self.levels[level] -= 1
        else:
            sequence = Sequence()
        sequence.add(piece)
        if sequence.filled == self.size:
            return sequence
        self.levels[sequence.filled] += 1
        self.open.setdefault(sequence.filled, []).append(sequence)
        return None

    def finish(self) -> Iterator[Sequence]:
        """Top up the fullest open sequences with pieces cut from the emptiest; one may stay short."""
        rest = [s for level in sorted(self.open) for s in self.open[level]]
        low = 0
        for high in range(len(rest) - 1, -1, -1):
            if high < low:
                break
            target = rest[high]
            while target.filled < self.size and low < high:
                source = rest[low]
                doc_id, start, ids, total = source.pieces.pop()
                room = self.size - target.filled
                source.filled -= len(ids)
                if len(ids) > room:
                    source.add((doc_id, start, ids[:-room], total))
                    start, ids = start + len(ids) - room, ids[-room:]
                target.add((doc_id, start, ids, total))
                if not source.pieces:
                    low += 1
            yield target


def _pieces(doc_id: int | None, ids: np.ndarray, size: int) -> Iterator[tuple]:
    for start in range(0, len(ids), size):
        yield doc_id, start, ids[start:start + size], len(ids)


def _packed(batches: Iterator[pa.RecordBatch], tokenizer_json: str, size: int, end_id: int) -> Iterator[Sequence]:
    encoder, packer = word_encoder(tokenizer_json), SumOfSquaresPacker(size)
    for batch in batches:
        doc_ids = batch.column(0).to_pylist()
        for block in encoder.encode(batch.column(1)):
            for i in range(len(block.offsets) - 1):
                ids = np.append(block.ids[block.offsets[i]:block.offsets[i + 1]], np.uint32(end_id))
                for piece in _pieces(doc_ids[block.first + i], ids, size):
                    if len(piece[2]) == size:
                        full = Sequence()
                        full.add(piece)
                    else:
                        full = packer.place(piece)
                    if full:
                        yield full
    yield from packer.finish()


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 1,
                   with_ids: bool = True) -> DataFrame:
    """Pack every document's token ids, each followed by ``end_id``, into sequences of ``size``.

    One row per piece: ``doc_id``, ``start`` (ids of its document before it),
    ``length``, ``ids_crc32`` (of its little-endian 32-bit ids), ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence and, unless ``with_ids`` is
    false, the ``ids``.  A document longer than a sequence fills whole ones
    with its beginning; its end and all shorter documents are placed by the
    sum-of-squares rule.  When a task has read its documents it cuts pieces of
    its emptiest sequences to fill the fullest, so each task leaves at most one
    sequence to be padded.

    Documents are packed where they are read: nothing is shuffled, and a task
    holds only its open sequences.  A null or empty text is ``end_id`` alone;
    repeated rows are packed each; a null doc_id stays null; other columns are
    ignored; no documents give no rows.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = pa.schema([(name, pa.int64()) for name in (
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")])
    if with_ids:
        schema = schema.append(pa.field("ids", pa.list_(pa.int32())))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        rows: list[tuple] = []
        for number, sequence in enumerate(_packed(batches, tokenizer.value, size, end_id)):
            offset = 0
            for doc_id, start, ids, total in sequence.pieces:
                row = (doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), total, first + number, offset)
                rows.append((*row, ids.astype(np.int32)) if with_ids else row)
                offset += len(ids)
            if len(rows) >= _ROWS_OUT:
                yield _batch(rows, schema)
                rows = []
        if rows:
            yield _batch(rows, schema)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        pack, PIECES + (", ids array<int>" if with_ids else ""))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens: where every piece lies, with its checksum."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), with_ids=False)
