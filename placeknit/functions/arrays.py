"""Index arithmetic shared by the routines that run on Arrow batches."""

import numpy as np


def expand_ranges(start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return every ``(k, position)`` with ``start[k] <= position < stop[k]``, ordered by ``k``."""
    sizes = stop - start
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    return range_idx, np.arange(len(range_idx)) + (stop - np.cumsum(sizes))[range_idx]


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values. Values must be non-negative."""
    return np.flatnonzero(np.diff(values, prepend=-1))


def group_by_key(rows: np.ndarray, keys: np.ndarray) -> list[np.ndarray]:
    """Group row indices by ``keys[row]``, in key order. Keys must be non-negative."""
    rows = rows[np.argsort(keys[rows])]
    return np.split(rows, find_run_starts(keys[rows]))[1:]


def batch_by_size(
    values: np.ndarray, sizes: np.ndarray | int, target_size: int
) -> list[np.ndarray]:
    """Split ``values`` into non-empty, consecutive batches whose ``sizes`` sum to about ``target_size``."""
    offsets = np.cumsum(np.broadcast_to(sizes, len(values))) - sizes
    return np.split(values, find_run_starts(offsets // target_size))[1:]


def sparse_nonzero(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``np.nonzero`` for a sparse boolean matrix by scanning eight cells at a time."""
    packed = np.packbits(mask, axis=None)
    nonzero_bytes = np.flatnonzero(packed != 0)
    bits = np.flatnonzero(np.unpackbits(packed[nonzero_bytes]).view(bool))
    return np.divmod(nonzero_bytes[bits >> 3] * 8 + (bits & 7), mask.shape[1])


def label_connected_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node with the lowest node id in its connected component, given undirected ``src``-``dst`` edges."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root
