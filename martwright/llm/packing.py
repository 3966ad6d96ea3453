"""Packing documents into training sequences of several permitted lengths.

Variable-capacity best-fit: pieces are placed longest first, each into the open
sequence that it leaves with the least space. If none has room, a new sequence
opens at the length whose cost per token it is expected to hold is least. At the
end every sequence shrinks to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPACITIES = (512, 1024, 2048, 4096, 8192)
#: Tokens that one task packs. Larger groups fill hardly better.
TOKENS_PER_TASK = 128_000_000
SCHEMA = "doc_id long, start long, n_tokens long, sequence long, capacity long, offset long"


def training_cost(length: int, width: int = 4096) -> float:
    """Relative cost of one sequence: dense layers grow with length, attention with its square."""
    return length * (1 + length / (12 * width))


def best_fit(lengths: np.ndarray, capacities: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place pieces of ``lengths`` (none above the largest capacity).

    Returns for each piece its sequence and offset, and the capacity of each sequence.
    """
    capacities = tuple(sorted(capacities))
    costs = {c: training_cost(c) for c in capacities}
    order = np.argsort(-lengths, kind="stable")
    rising = lengths[order][::-1]
    mass = np.concatenate([[0], np.cumsum(rising)])
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    used: list[int] = []
    room: list[tuple[int, int]] = []  # (free space, sequence), sorted

    def expected(capacity: int, length: int, left: int) -> float:
        """Tokens the sequence will hold if the pieces still to come that fit fill it."""
        free = capacity - length
        fitting = min(left, int(np.searchsorted(rising, free, "right")))
        return length + min(free, int(mass[fitting]))

    for done, piece in enumerate(order.tolist()):
        length = int(lengths[piece])
        at = bisect_left(room, (length, -1))
        if at < len(room):
            free, target = room.pop(at)
        else:
            left = len(order) - done - 1
            free = min((c for c in capacities if c >= length),
                       key=lambda c: costs[c] / max(1, expected(c, length, left)))
            target = len(used)
            used.append(0)
        sequence[piece], offset[piece] = target, used[target]
        used[target] += length
        if free > length:
            insort(room, (free - length, target))
    fitted = [capacities[bisect_left(capacities, n)] for n in used]
    return sequence, offset, np.array(fitted, np.int64)


def _pack_task(capacities: tuple[int, ...]):
    top = max(capacities)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = list(batches)
        if not sum(batch.num_rows for batch in lengths):
            return
        rows = pa.Table.from_batches(lengths)
        total = rows["length"].to_numpy()
        pieces = np.maximum(1, -(-total // top))  # an empty document keeps one piece of no tokens
        owner = np.repeat(np.arange(len(total)), pieces)
        start = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * top
        length = np.minimum(top, total[owner] - start)
        sequence, offset, fitted = best_fit(length, capacities)
        first = TaskContext.get().partitionId() << 32
        packed = rows["doc_id"].take(pa.array(owner)), start, length, first + sequence, fitted[sequence], offset
        names = ["doc_id", "start", "n_tokens", "sequence", "capacity", "offset"]
        yield from pa.table([x if isinstance(x, pa.ChunkedArray) else pa.array(x) for x in packed],
                            names).to_batches(10_000)

    return run


def pack_documents(docs: DataFrame, capacities: tuple[int, ...] = CAPACITIES, length: Column | None = None,
                   tokens_per_task: int = TOKENS_PER_TASK) -> DataFrame:
    """One row per piece of a document: where it starts, its sequence, offset and the sequence's length.

    ``length`` counts the tokens of a row; by default one per UTF-8 byte and one end
    mark, as byte-level models read it. Documents above the largest capacity are cut
    into pieces of that size and a rest, so no token is lost. A null text counts as
    empty. Repeated rows are packed separately, other columns are ignored, and an
    empty table gives no rows.

    Tasks pack equal shares of the rows, dealt in turn, so no key can overload one.
    """
    if length is None:
        length = F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(1)
    lengths = docs.select("doc_id", F.coalesce(length.cast("long"), F.lit(0)).alias("length"))
    total = lengths.agg(F.sum("length")).first()[0] or 0
    tasks = 1 + total // tokens_per_task
    return lengths.repartition(tasks).mapInArrow(_pack_task(capacities), SCHEMA)
