"""Pack tokenized documents into training sequences of equal length and similar attention cost.

The time a sequence takes to train on grows with its tokens and with the square
of each document's length in it, since attention stays within a document. Full
sequences that differ widely in that cost leave workers waiting for the slowest
one. Documents are therefore dealt from the longest to the shortest, each to the
sequence that costs least so far and still has room.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitledger.llm.tokens import chunk_ids, default_vocabulary

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)
#: Tokens whose linear cost equals the quadratic cost of one token pair: six times a model width of 1,024.
LINEAR_COST = 6 * 1024


def balance(lengths: np.ndarray, capacity: int, linear_cost: int = LINEAR_COST) -> list[tuple[int, int, int, int]]:
    """Deal documents of these lengths to sequences: (document, start, length, sequence) in reading order.

    As few sequences are used as can hold all tokens. What exceeds a whole
    sequence fills sequences of its own. A document that fits nowhere whole is
    cut to the room that is left, so only the last tokens of one sequence stay empty.
    """
    placed, number = [], 0
    rest: list[tuple[int, int, int]] = []
    for document, length in enumerate(lengths.tolist()):
        whole = length // capacity * capacity
        for start in range(0, whole, capacity):
            placed.append((document, start, capacity, number))
            number += 1
        if length > whole:
            rest.append((length - whole, document, whole))
    rest.sort(key=lambda piece: (-piece[0], piece[1]))
    count = -(-sum(piece[0] for piece in rest) // capacity)
    room, cost = np.full(count, capacity, np.int64), np.zeros(count)
    uncut = []
    for length, document, start in rest:
        lowest = int(np.where(room >= length, cost, np.inf).argmin())
        if room[lowest] < length:
            uncut.append((length, document, start))
            continue
        placed.append((document, start, length, number + lowest))
        room[lowest] -= length
        cost[lowest] += length * linear_cost + length * length
    for length, document, start in uncut:
        while length:
            widest = int(room.argmax())
            part = min(length, int(room[widest]))
            placed.append((document, start, part, number + widest))
            room[widest] -= part
            start, length = start + part, length - part
    return placed


def pack_documents(
    docs: DataFrame,
    vocabulary: str | None = None,
    sequence_tokens: int = 4096,
    end_id: int = 2,
    window_tokens: int = 4_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per piece of a document, with its token ids and its place in a sequence.

    Each task tokenizes its share of the documents and packs them in windows of
    about ``window_tokens`` tokens, so nothing is shuffled, memory is bounded and
    at most one sequence per window is not full. Texts are tokenized whole and
    closed by ``end_id``; a NULL or empty text is that id alone. Rows that repeat
    an id are packed each on its own. An empty table gives no rows, other
    columns are ignored. Sequence ids are unique but have gaps.
    """
    path = vocabulary or default_vocabulary()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = chunk_ids(path)
        end = end_id.to_bytes(4, "little")
        first = TaskContext.get().partitionId() << 33
        keys: list[int | None] = []
        encoded: list[bytes] = []
        tokens = 0

        def flush() -> pa.RecordBatch:
            nonlocal first
            lengths = np.array([len(ids) // 4 for ids in encoded], np.int64)
            pieces = balance(lengths, sequence_tokens)
            filled: dict[int, int] = {}
            offsets = []
            for _, _, length, sequence in pieces:
                offsets.append(filled.get(sequence, 0))
                filled[sequence] = offsets[-1] + length
            columns = [
                pa.array([keys[d] for d, _, _, _ in pieces], pa.int64()),
                pa.array([s for _, s, _, _ in pieces], pa.int64()),
                pa.array([n for _, _, n, _ in pieces], pa.int64()),
                pa.array([encoded[d][4 * s : 4 * (s + n)] for d, s, n, _ in pieces], pa.binary()),
                pa.array([int(lengths[d]) for d, _, _, _ in pieces], pa.int64()),
                pa.array([first + q for _, _, _, q in pieces], pa.int64()),
                pa.array(offsets, pa.int64()),
            ]
            first += len(filled)
            return pa.RecordBatch.from_arrays(
                columns, ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            )

        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                encoded.append(ids_of.of_text(text.as_py() or "") + end)
                keys.append(key)
                tokens += len(encoded[-1]) // 4
                if tokens >= window_tokens:
                    yield flush()
                    keys, encoded, tokens = [], [], 0
        if keys:
            yield flush()

    return docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(pack, PIECES)
