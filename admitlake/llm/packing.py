"""Packing documents into training sequences of several permitted lengths.

Every task packs the documents it reads, group by group, so no text is shuffled
and memory is bounded by one group. Within a group the longest pieces go first,
each into the open sequence it fills best. Where none has room, a new sequence is
opened with the length that costs least per token it can expect to hold, and at
the end every sequence shrinks to the shortest permitted length for its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .textbatch import split_words, text_chunks

CAPACITIES = (512, 1024, 2048, 4096, 8192)
# Attention makes a token dearer in a longer sequence: twice as dear in one this long.
DOUBLE_COST_AT = 65_536
GROUP_TOKENS = 2_000_000

SCHEMA = ("sequence_id long, capacity int, sequence_tokens int, start int, "
          "doc_id long, piece int, n_tokens int, text string")


def best_fit(lengths: Sequence[int], capacities: Sequence[int] = CAPACITIES) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Pack pieces of the given lengths (each at most the largest capacity).

    Returns each piece's sequence and its start there, and each sequence's length.
    """
    capacities = sorted(capacities)
    lengths = np.asarray(lengths, np.int64)
    order = np.argsort(-lengths, kind="stable")
    pending = np.concatenate([np.cumsum(lengths[order][::-1])[::-1], [0]])  # tokens not yet placed, by step
    ascending = lengths[order][::-1]
    upto = np.concatenate([[0], np.cumsum(ascending)])
    sequence, start = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    filled: list[int] = []
    opened: list[int] = []
    gaps: list[tuple[int, int]] = []  # free tokens and number of every sequence with room, sorted
    for step, piece in enumerate(order.tolist()):
        length = int(lengths[piece])
        at = bisect_left(gaps, (length, -1))
        if at < len(gaps):
            _, number = gaps.pop(at)
        else:
            def cost(capacity: int, length: int = length, step: int = step) -> float:
                fitting = upto[np.searchsorted(ascending, capacity - length, "right")]
                expected = min(capacity, length + min(int(fitting), int(pending[step + 1])))
                return capacity * (1 + capacity / DOUBLE_COST_AT) / max(expected, 1)

            number = len(filled)
            opened.append(min((c for c in capacities if c >= length), key=cost))
            filled.append(0)
        sequence[piece], start[piece] = number, filled[number]
        filled[number] += length
        if opened[number] > filled[number]:
            insort(gaps, (opened[number] - filled[number], number))
    return sequence, start, [capacities[bisect_left(capacities, n)] for n in filled]


def _pieces(batch: pa.RecordBatch, longest: int) -> Iterator[tuple[int | None, int, int, bytes]]:
    """Document id, piece number, tokens and text of every piece of a batch's documents."""
    ids = batch.column(0).to_pylist()
    for chunk in text_chunks(batch.column(1), lower=False):
        words = split_words(chunk)
        first_word = np.searchsorted(words.row, np.arange(len(chunk.offsets)))
        for row in range(len(chunk.offsets) - 1):
            begin, end = first_word[row], first_word[row + 1]
            tokens = int(end - begin) + 1
            cuts = [int(chunk.offsets[row]), *words.start[begin + longest:end:longest].tolist()]
            if (tokens - 1) % longest == 0 and tokens > 1:
                cuts.append(int(chunk.offsets[row + 1]))
            cuts.append(int(chunk.offsets[row + 1]))
            for piece, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                yield ids[chunk.first + row], piece, min(longest, tokens - piece * longest), chunk.data[a:b].tobytes()


def pack_documents(docs: DataFrame, capacities: Sequence[int] = CAPACITIES) -> DataFrame:
    """Assign every document of ``docs`` (doc_id, text) to training sequences.

    Tokens are the words between white space and one end mark per document. A
    document longer than the largest capacity is cut at words into pieces; the
    pieces' texts joined in order give the document's text again. One row is
    returned per piece, with its sequence, the sequence's length (``capacity``)
    and used tokens, and the piece's first token there. A missing or empty text is
    a single end mark. Repeated rows are packed as often as they occur; columns
    other than doc_id and text are not read.
    """
    ship_package(docs.sparkSession)
    longest = max(capacities)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 33
        group: list[tuple] = []
        tokens = 0

        def packed() -> pa.RecordBatch:
            nonlocal next_id
            ids, piece, length, text = zip(*group)
            sequence, start, capacity = best_fit(length, capacities)
            used = np.bincount(sequence, length).astype(np.int32)
            columns = [pa.array(sequence + next_id), pa.array(np.array(capacity, np.int32)[sequence]),
                       pa.array(used[sequence]), pa.array(start.astype(np.int32)), pa.array(ids, pa.int64()),
                       pa.array(piece, pa.int32()), pa.array(length, pa.int32()),
                       pa.array(text, pa.binary()).cast(pa.string())]
            next_id += len(capacity)
            return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in SCHEMA.split(", ")])

        for batch in batches:
            for piece in _pieces(batch, longest):
                group.append(piece)
                tokens += piece[2]
                if tokens >= GROUP_TOKENS:
                    yield packed()
                    group, tokens = [], 0
        if group:
            yield packed()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, SCHEMA)
