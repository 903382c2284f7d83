"""An inverted index over encoded features, for looking up the rows with a given code without a full scan."""

import numpy as np

from nightledger.functions.arrays import take_unchecked, run_start_mask

_CODE_BITS = 32


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest unsigned dtype that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


class CodeTable:
    """Indexed rows with one code per feature. A *cell* is an observed (slot, code) pair, numbered in sorted order.

    Attributes:
        cells: the cell index for each row and feature slot.
        rows, starts: the rows in cell c are ``rows[starts[c] : starts[c + 1]]``.
    """

    def __init__(self, codes: np.ndarray):
        columns = np.ascontiguousarray(codes.T)
        order = np.array(
            [downcast_unsigned(column).argsort(kind="stable") for column in columns],
            int,
        ).reshape(columns.shape)
        slots = np.arange(len(columns))[:, None]
        keys = (
            slots << _CODE_BITS | np.take_along_axis(columns, order, axis=1)
        ).ravel()
        is_cell_start = run_start_mask(keys)
        self._keys = keys[is_cell_start]
        self.starts = np.append(np.flatnonzero(is_cell_start), len(keys))
        self.rows = downcast_unsigned(order.ravel())
        self.cells = np.empty(codes.shape, np.min_scalar_type(len(self._keys)))
        self.cells[order, slots] = is_cell_start.cumsum().reshape(order.shape) - 1

    def __len__(self) -> int:
        return len(self.cells)

    @property
    def slots(self) -> np.ndarray:
        """The feature slot of each cell."""
        return self._keys >> _CODE_BITS

    @property
    def codes(self) -> np.ndarray:
        """The code of each cell."""
        return self._keys & (1 << _CODE_BITS) - 1

    def cell_ranges(
        self, slots: np.ndarray, lows: np.ndarray, highs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert inclusive ranges of each slot's codes to half-open ranges of cell indices."""
        start_cells = self._keys.searchsorted(slots << _CODE_BITS | lows)
        end_cells = self._keys.searchsorted(slots << _CODE_BITS | highs, "right")
        return start_cells.astype(self.cells.dtype), end_cells.astype(self.cells.dtype)

    def smaller_side(
        self, slot: int, start_cell: int, end_cell: int
    ) -> tuple[bool, np.ndarray]:
        """Return (True, rows in the slot's cell range) if they are at most half of all rows, else (False, the rest)."""
        n_rows = len(self)
        start = self.starts.item(start_cell)
        end = self.starts.item(end_cell)
        if 2 * (end - start) <= n_rows:
            return True, self.rows[start:end]
        return False, np.concatenate(
            [self.rows[slot * n_rows : start], self.rows[end : (slot + 1) * n_rows]]
        )

    def rows_of(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated row indices of the given cells, and each cell's row count."""
        sizes = self.starts[cells + 1] - self.starts[cells]
        return (
            take_unchecked(
                self.rows,
                np.arange(sizes.sum())
                + (self.starts[cells + 1] - sizes.cumsum()).repeat(sizes),
            ),
            sizes,
        )

    def cell_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` by cell. Its last axis must index the rows."""
        row_indices = self.rows.astype(np.intp)
        vectors = values.reshape(-1, len(self))
        sums = [
            np.add.reduceat(take_unchecked(vector, row_indices), self.starts[:-1])
            for vector in vectors
        ]
        return np.array(sums).reshape(*values.shape[:-1], -1)
