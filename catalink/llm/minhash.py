"""SuperMinHash signatures of shingle sets.

Each element of a set draws a random order of the signature's lanes and offers to the lane
in place j a value between j and j + 1; a lane keeps the least value offered. As one element
serves every lane once, the lanes depend on each other in a way that lowers the variance of
similarity estimates against independent minima. An element's later offers cannot win once
all lanes are below j, so large sets stop after a few places.
"""

from __future__ import annotations

import numpy as np

from catalink.llm.words import mix

LANES = 240
_U64 = np.uint64
_STEP = _U64(0x9E3779B97F4A7C15)


def signatures(elements: np.ndarray, owners: np.ndarray, sets: int) -> np.ndarray:
    """One row of LANES values for each set, from the hashes of its distinct elements; an
    empty set keeps the largest value in all lanes."""
    lanes = np.full(sets * LANES, np.iinfo(np.uint64).max, dtype=_U64)
    places = np.broadcast_to(np.arange(LANES, dtype=np.uint8), (len(elements), LANES)).copy()
    row = np.arange(len(elements))
    state = elements.copy()
    for j in range(LANES):
        state += _STEP
        drawn = mix(state)
        k = j + ((drawn & _U64(0xFFFFFFFF)) * _U64(LANES - j) >> _U64(32)).astype(np.int64)
        lane = places[row, k]
        places[row, k] = places[row, j]
        offer = (_U64(j) << _U64(32)) | (drawn >> _U64(32))
        np.minimum.at(lanes, owners * LANES + lane, offer)
        highest = lanes.reshape(sets, LANES).max(1)
        active = (highest >= _U64(j + 1) << _U64(32))[owners]
        if not active.all():
            row, state, owners = row[active], state[active], owners[active]
        if not len(row):
            break
    return lanes.reshape(sets, LANES)
