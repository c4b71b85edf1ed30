"""Comparing the members of one group of hashed sets inside a task.

A group is compared member by member: each one is held against only those that
it isn't yet connected to.  A group of thousands of near copies is connected
after a few members, and what leaves the task is a spanning forest of the links,
never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

Matches = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


def block_cells(id_col: str, blocks: Column) -> Column:
    """Array of the cells that a member of a group of ``blocks`` blocks takes part in.

    Members are dealt to blocks by a hash; each pair of blocks meets in one cell, so
    every two members meet and no task holds more than two blocks.
    """
    own = F.pmod(F.xxhash64(id_col), blocks)
    return F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1),
                       lambda other: F.least(own, other) * blocks + F.greatest(own, other))


def grouped(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of the consecutive rows with equal ``keys``, across batch borders."""
    held: list[pa.Table] = []
    held_key = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        table = pa.Table.from_batches([batch])
        columns = [table.column(k).to_numpy() for k in keys]
        changed = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
        cuts = [0, *(np.flatnonzero(changed) + 1).tolist(), table.num_rows]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            key = tuple(c[start] for c in columns)
            if held and key != held_key:
                yield pa.concat_tables(held)
                held = []
            held_key = key
            held.append(table.slice(start, end - start))
    if held:
        yield pa.concat_tables(held)


def link_batch(ids: np.ndarray, links: list[tuple[int, int]]) -> pa.RecordBatch:
    """The links as rows (a, b) of ids."""
    ends = ids[np.array(links, np.int64).reshape(-1, 2)]
    return pa.RecordBatch.from_arrays([pa.array(ends[:, 0].copy()), pa.array(ends[:, 1].copy())], names=["a", "b"])


def spanning_links(sets: list[np.ndarray], matches: Matches) -> list[tuple[int, int]]:
    """Links (i, j) that connect the members of ``sets`` just as all matching pairs would.

    ``matches(i, others, overlaps)`` says which of ``others`` match member ``i``, given the
    sizes of their intersections with it.
    """
    sizes = np.array([len(s) for s in sets])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    label = np.arange(len(sets))
    marked = np.zeros(len(values), np.int32)
    links = []
    for i in range(len(sets) - 1):
        others = i + 1 + np.flatnonzero(label[i + 1:] != label[i])
        if not len(others):
            continue
        own = codes[starts[i]:starts[i + 1]]
        marked[own] = 1
        running = np.concatenate(([0], np.cumsum(marked[codes[starts[i + 1]:]])))
        marked[own] = 0
        overlaps = running[starts[others + 1] - starts[i + 1]] - running[starts[others] - starts[i + 1]]
        found = others[matches(i, others, overlaps)]
        links += [(i, int(j)) for j in found[np.unique(label[found], return_index=True)[1]]]
        label[np.isin(label, label[found])] = label[i]
    return links
