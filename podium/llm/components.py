"""The links that a dense block of near copies needs."""

from __future__ import annotations

import numpy as np


def spanning_links(linked: np.ndarray, rows: np.ndarray, cols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the boolean matrix ``linked`` connects.

    ``rows`` and ``cols`` are the ids of its two sides. At most one link per id
    is returned, so a dense block of near copies does not list its pairs.
    """
    far = np.iinfo(np.int64).max
    row_label, col_label = rows.copy(), cols.copy()
    while True:
        new_rows = np.minimum(row_label, np.where(linked, col_label[None, :], far).min(axis=1, initial=far))
        new_cols = np.minimum(col_label, np.where(linked, new_rows[:, None], far).min(axis=0, initial=far))
        if np.array_equal(new_rows, row_label) and np.array_equal(new_cols, col_label):
            break
        row_label, col_label = new_rows, new_cols
    ids, labels = np.concatenate([rows, cols]), np.concatenate([row_label, col_label])
    moved = ids != labels
    return ids[moved], labels[moved]
