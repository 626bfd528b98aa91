"""Positions on a Hilbert curve, for NumPy arrays and as a Spark column expression.

The curve visits every cell of a grid so that neighbours on the curve are neighbours in the grid.
It is walked bit by bit from the top: a state says how the curve is turned in the current cell,
and a table gives, per state and sub-cell, the sub-cell's place on the curve and the next state.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@lru_cache(maxsize=8)
def curve_table(dims: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, next state) by ``state * 2**dims + sub-cell`` for curves of ``dims`` dimensions.

    A state is an entry corner and a direction: ``corner * dims + direction``.
    """
    size = 1 << dims
    rotate = lambda bits, by: ((bits << (by % dims)) | (bits >> (dims - by % dims))) & (size - 1)
    place = np.zeros(size, dtype=np.int64)
    for w in range(size):
        place[w ^ (w >> 1)] = w  # inverse of the Gray code
    enter = [0 if w == 0 else (v := 2 * ((w - 1) // 2)) ^ (v >> 1) for w in range(size)]
    ones = lambda w: (~w & (w + 1)).bit_length() - 1  # trailing one bits
    turn = [0 if w == 0 else ones(w if w % 2 else w - 1) % dims for w in range(size)]
    places, states = np.zeros((size * dims, size), dtype=np.int64), np.zeros((size * dims, size), dtype=np.int64)
    cells, enter, turn = np.arange(size), np.array(enter), np.array(turn)
    for corner in range(size):
        for direction in range(dims):
            w = place[rotate(cells ^ corner, dims - direction - 1)]
            places[corner * dims + direction] = w
            states[corner * dims + direction] = ((corner ^ rotate(enter[w], direction + 1)) * dims
                                                 + (direction + turn[w] + 1) % dims)
    return places.reshape(-1), states.reshape(-1)


def curve_positions(cells: np.ndarray, bits: int) -> np.ndarray:
    """Curve position of each row of ``cells`` (whole numbers below ``2**bits``)."""
    dims = cells.shape[1]
    places, states = curve_table(dims)
    state, out = np.zeros(len(cells), dtype=np.int64), np.zeros(len(cells), dtype=np.int64)
    for level in range(bits - 1, -1, -1):
        at = (state << dims) | (((cells >> level) & 1) << np.arange(dims)).sum(axis=1)
        out, state = (out << dims) | places[at], states[at]
    return out


def curve_position(cells: Sequence[Column], bits: int) -> Column:
    """The same for two or three columns of whole numbers below ``2**bits``."""
    dims = len(cells)
    places, states = (F.array(*[F.lit(int(x)) for x in table]) for table in curve_table(dims))
    step = F.struct(F.lit(0).alias("state"), F.lit(0).cast("long").alias("at"))

    def down(walk: Column, level: Column) -> Column:
        corner = sum((F.call_function("shiftright", c.cast("int"), level).bitwiseAND(1) * (1 << d)
                      for d, c in enumerate(cells)), F.lit(0))
        entry = walk["state"] * (1 << dims) + corner + 1
        return F.struct(F.element_at(states, entry).alias("state"),
                        (walk["at"] * (1 << dims) + F.element_at(places, entry)).cast("long").alias("at"))

    return F.aggregate(F.sequence(F.lit(bits - 1), F.lit(0)), step, down, lambda walk: walk["at"])
