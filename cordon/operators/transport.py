"""Cheapest way to move surpluses to where something is lacking."""

from __future__ import annotations

import numpy as np

_FAR = np.int64(1) << 60


def cheapest_moves(surplus: np.ndarray, lack: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Units moved from each surplus (row) to each lack (column): as many as possible, at the least total cost.

    All three are whole numbers. Units go along the cheapest open path one after another; a path
    may take back earlier moves, so the total stays the least possible for what has been moved.
    """
    surplus, lack, cost = surplus.astype(np.int64), lack.astype(np.int64), cost.astype(np.int64)
    moves = np.zeros(cost.shape, np.int64)
    while surplus.any() and lack.any():
        # A step back is noted only where it is strictly shorter, so that ties never close a circle.
        to_row, back = np.where(surplus > 0, 0, _FAR), np.full(len(surplus), -1)
        to_column, via = np.full(len(lack), _FAR), np.full(len(lack), -1)
        while True:
            reach = to_row[:, None] + cost
            shorter = reach.min(axis=0) < to_column
            via = np.where(shorter, reach.argmin(axis=0), via)
            to_column = np.where(shorter, reach.min(axis=0), to_column)
            returned = np.where(moves > 0, to_column - cost, _FAR)
            nearer = returned.min(axis=1) < to_row
            if not nearer.any():
                break
            to_row = np.where(nearer, returned.min(axis=1), to_row)
            back = np.where(nearer, returned.argmin(axis=1), back)
        column, path = int(np.where(lack > 0, to_column, _FAR).argmin()), []
        units = lack[column]
        while True:
            row = int(via[column])
            path.append((row, column, 1))
            if back[row] < 0:
                break
            column = int(back[row])
            path.append((row, column, -1))
            units = min(units, moves[row, column])
        units = min(units, surplus[row])
        surplus[row] -= units
        lack[path[0][1]] -= units
        for r, c, sign in path:
            moves[r, c] += sign * units
    return moves
