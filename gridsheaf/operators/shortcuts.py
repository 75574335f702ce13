"""Partition-local path compression, applied to batches of bounded size.

The graph operators are correct without this step. Like a partial aggregation, it does in memory
the work that needs no other partition's rows, which eliminates most distributed iterations.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOCAL_BATCH_ROWS = 1_000_000


def contract_links(
    batches: Iterable[pa.RecordBatch], slab_rows: int
) -> Iterator[pa.RecordBatch]:
    """Replace ``(node, lower)`` edges with edges to the minimum node of each local component."""
    for table in _rebatch(batches, slab_rows):
        endpoints = pa.chunked_array(table["node"].chunks + table["lower"].chunks)
        nodes = pc.unique(endpoints).sort()
        src_idx, dst_idx = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
        labels = np.arange(len(nodes))
        while (labels[src_idx] != labels[dst_idx]).any():
            endpoint_labels = labels[src_idx], labels[dst_idx]
            np.minimum.at(
                labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
            )
            while (labels != labels[labels]).any():
                labels = labels[labels]
        non_root_idx = np.flatnonzero(labels != np.arange(len(nodes)))
        yield pa.record_batch(
            {
                "node": nodes.take(non_root_idx),
                "lower": nodes.take(labels[non_root_idx]),
            }
        )


def climb_chains(
    batches: Iterable[pa.RecordBatch], slab_rows: int
) -> Iterator[pa.RecordBatch]:
    """Resolve each ``node`` to its furthest ``ancestor`` in the batch, accumulating ``depth``."""
    for table in _rebatch(batches, slab_rows):
        ancestor_idx = (
            pc.index_in(table["ancestor"], table["node"])
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        depth = table["depth"].to_numpy().copy()
        ancestor_idx[depth == 0] = -1
        furthest_idx = np.arange(len(table))
        while len(active_idx := np.flatnonzero(ancestor_idx >= 0)):
            next_idx = ancestor_idx[active_idx]
            depth[active_idx] += depth[next_idx]
            furthest_idx[active_idx], ancestor_idx[active_idx] = (
                furthest_idx[next_idx],
                ancestor_idx[next_idx],
            )
        furthest_rows = table.take(furthest_idx)
        yield from pa.table(
            {
                "node": table["node"],
                "ancestor": furthest_rows["ancestor"],
                "depth": depth,
                "at_root": furthest_rows["at_root"],
            }
        ).to_batches()


def _rebatch(batches: Iterable[pa.RecordBatch], slab_rows: int) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        for offset in range(0, len(batch), slab_rows):
            buffer.append(batch.slice(offset, slab_rows))
            n_rows += len(buffer[-1])
            if n_rows >= slab_rows:
                yield pa.Table.from_batches(buffer)
                buffer, n_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
