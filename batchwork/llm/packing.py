"""Packing pieces of documents into sequences of a fixed size by length patterns.

The pieces' lengths form a histogram with at most as many bars as the sequence has places.
Patterns of one to four lengths that fill a sequence are enumerated, and non-negative least
squares says how often to repeat each of them to use the histogram up.  Rounded down, the
patterns take nearly all pieces; best fit packs what is left.  Only the histogram is
planned centrally.  The pieces stay where they are and look up their place by length and number.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from batchwork.llm.staging import staged

# Partners tried for each length when patterns are enumerated, and steps of the least-squares fit.
PARTNERS = 12
FIT_STEPS = 400


def length_patterns(histogram: np.ndarray) -> np.ndarray:
    """Patterns of up to four lengths, each row padded with 0, that leave no room for another length.

    ``histogram[n]`` counts the pieces of length n; its last index is the size of a sequence.
    """
    size = len(histogram) - 1
    present = np.flatnonzero(histogram)
    fitting = np.zeros(size + 1, np.int64)  # the greatest length present up to each index
    fitting[present] = present
    fitting = np.maximum.accumulate(fitting)
    rows = np.zeros((len(present), 4), np.int64)
    rows[:, 0] = present
    spread = present[np.linspace(0, len(present) - 1, min(PARTNERS, len(present))).astype(int)] if len(present) else present
    found = []
    for column in (1, 2, 3):
        room = size - rows.sum(axis=1)
        closed = rows.copy()
        closed[:, column] = fitting[room]
        found.append(closed)
        if column < 3:
            opened = np.repeat(rows, len(spread), axis=0)
            opened[:, column] = np.tile(spread, len(rows))
            rows = opened[opened.sum(axis=1) <= size]
            if len(rows) > 20_000:
                rows = rows[np.linspace(0, len(rows) - 1, 20_000).astype(int)]
    patterns = np.sort(np.concatenate(found), axis=1)[:, ::-1]
    return np.unique(patterns, axis=0)


def fit_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """How often to repeat each pattern: non-negative least squares by accelerated gradient steps."""
    target = histogram.astype(float)
    target[0] = 0

    def used(counts: np.ndarray) -> np.ndarray:
        total = np.bincount(patterns.ravel(), np.repeat(counts, patterns.shape[1]), len(target))
        total[0] = 0
        return total

    start = np.ones(len(patterns))
    for _ in range(20):  # power iteration for the largest step that converges
        start = used(start)[patterns].sum(axis=1)
        norm = np.linalg.norm(start)
        start /= norm
    counts = ahead = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(FIT_STEPS):
        error = used(ahead) - target
        moved = np.maximum(0, ahead - error[patterns].sum(axis=1) / (1.05 * norm))
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = moved + (pace - 1) / faster * (moved - counts)
        counts, pace = moved, faster
    return counts


def packing_plan(histogram: np.ndarray) -> np.ndarray:
    """Places for all pieces of a histogram, as rows (length, number, sequence, offset).

    A row holds for the pieces of its length from ``number`` on, up to the next row's: the first
    is put into ``sequence`` at ``offset``, the next into the following sequence, and so on.
    """
    left = histogram.astype(np.int64).copy()
    size = len(left) - 1
    taken = np.zeros_like(left)
    plan, sequences = [], 0
    # Sequences with room, as (first sequence, how many), by the room that they have.
    rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def place(length: int, count: int, sequence: int, offset: int) -> None:
        plan.append((length, taken[length], sequence, offset))
        taken[length] += count
        left[length] -= count

    if left.any():
        patterns = length_patterns(left)
        counts = fit_counts(patterns, left)
        for at in np.argsort(-counts):
            lengths = patterns[at][patterns[at] > 0]
            kinds, times = np.unique(lengths, return_counts=True)
            count = min(int(counts[at]), int((left[kinds] // times).min()))
            if count < 1:
                continue
            offset = 0
            for length in lengths.tolist():
                place(length, count, sequences, offset)
                offset += length
            if offset < size:
                rooms[size - offset].append((sequences, count))
            sequences += count
    for length in range(size, 0, -1):
        while left[length]:
            room = next((r for r in range(length, size) if rooms[r]), size)
            sequence, count = rooms[room].pop() if room < size else (sequences, int(left[length]))
            sequences += count if room == size else 0
            used = min(count, int(left[length]))
            place(length, used, sequence, size - room)
            if used < count:
                rooms[room].append((sequence + used, count - used))
            rooms[room - length].append((sequence, used))
    return np.array(sorted(plan), np.int64).reshape(-1, 4)


def _number(schema: StructType, size: int):
    """A task that numbers its pieces of each length, for ``mapInArrow``."""

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        seen = np.zeros(size + 1, np.int64)
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            order = np.argsort(lengths, kind="stable")
            inline = lengths[order]
            nth = np.empty(len(lengths), np.int64)
            nth[order] = np.arange(len(lengths)) - np.searchsorted(inline, inline) + seen[inline]
            seen += np.bincount(lengths, minlength=size + 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(lengths), part, np.int32)), pa.array(nth)], names=schema.names)

    return number


def pack_pieces(pieces: DataFrame, size: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in few sequences of up to ``size`` places.

    Needs a column ``length`` (int, 1 to ``size``, never null); all others are carried along.
    The pieces of a sequence follow each other without gaps from offset 0.  No pieces give no rows.
    """
    schema = StructType([*pieces.schema.fields]).add("_part", IntegerType()).add("_nth", LongType())
    numbered = staged(pieces.mapInArrow(_number(schema, size), schema), "numbered-pieces")
    by_part = numbered.groupBy("_part", "length").agg(F.count(F.lit(1)).alias("_count"))
    histogram = np.zeros(size + 1, np.int64)
    for length, count in by_part.groupBy("length").agg(F.sum("_count")).collect():  # at most ``size`` rows
        histogram[length] = count
    plan = packing_plan(histogram)
    most = int(histogram.max()) + 1
    keys = plan[:, 0] * most + plan[:, 1]
    earlier = Window.partitionBy("length").orderBy("_part")
    before = by_part.select("_part", "length", (F.sum("_count").over(earlier) - F.col("_count")).alias("_before"))
    out = StructType([*pieces.schema.fields]).add("sequence_id", LongType()).add("offset", LongType())

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column("_nth").to_numpy()
            at = np.searchsorted(keys, batch.column("length").to_numpy().astype(np.int64) * most + number, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in out.names[:-2]), pa.array(plan[at, 2] + number - plan[at, 1]),
                 pa.array(plan[at, 3])], names=out.names)

    counted = numbered.join(before, ["_part", "length"]).withColumn("_nth", F.col("_nth") + F.col("_before"))
    return counted.select(*pieces.columns, "_nth").mapInArrow(place, out)
