"""Pairing two small sets one to one at the least total cost."""

from __future__ import annotations

import numpy as np


def cheapest_pairs(costs: np.ndarray) -> list[tuple[int, int]]:
    """(row, column) pairs, as many as the smaller side allows, with the least possible sum of ``costs``.

    Rows are added one by one. Each takes the cheapest chain of swaps that frees a
    column for it, measured in costs reduced by prices that keep earlier pairs best.
    The work grows with the cube of the size, so this is for centre sets, not photos.
    """
    if costs.shape[0] > costs.shape[1]:
        return sorted((row, column) for column, row in cheapest_pairs(costs.T))
    rows, columns = costs.shape
    owner = np.full(columns, -1)
    row_price, column_price = np.zeros(rows), np.zeros(columns)
    for new in range(rows):
        reach, came_from = np.full(columns, np.inf), np.full(columns, -1)
        done = np.zeros(columns, bool)
        row, at, travelled = new, -1, 0.0
        while True:
            through = travelled + costs[row] - row_price[row] - column_price
            shorter = ~done & (through < reach)
            reach[shorter], came_from[shorter] = through[shorter], at
            at = int(np.where(done, np.inf, reach).argmin())
            travelled = reach[at]
            if owner[at] < 0:
                break
            done[at] = True
            row = owner[at]
        row_price[new] += travelled
        row_price[owner[done]] += travelled - reach[done]
        column_price[done] -= travelled - reach[done]
        while at >= 0:
            before = came_from[at]
            owner[at] = owner[before] if before >= 0 else new
            at = before
    return sorted((int(row), int(column)) for column, row in enumerate(owner) if row >= 0)
