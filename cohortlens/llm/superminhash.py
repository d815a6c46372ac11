"""SuperMinHash signatures of many sets at once.

Every element visits the ``m`` signature places in an order of its own, a pseudo-random
permutation drawn step by step, and offers the value *step + uniform random number* at each.
A place keeps the smallest offer. Because one element's offers all differ in their whole part,
the places of a signature depend on each other in a way that lowers the variance of the
similarity estimate compared with independent hash functions. As later steps only offer larger
values, a set is finished as soon as every place holds a value below the next step, which for
sets larger than the signature is after a few steps.
"""

import numpy as np

from cohortlens.llm.words import mix

_STEP = 0x9E3779B97F4A7C15


def signatures(elements: np.ndarray, first: np.ndarray, places: int) -> np.ndarray:
    """One row of ``places`` values for each set; set ``i`` holds the distinct 64-bit hashes
    ``elements[first[i]:first[i + 1]]``. Two sets agree at a place with a probability of their
    Jaccard similarity. An empty set has ``inf`` everywhere."""
    sets = len(first) - 1
    best = np.full(sets * places, np.inf)
    owner = np.repeat(np.arange(sets), np.diff(first))
    drawn: list[np.ndarray] = []
    for step in range(places):
        if not len(elements):
            break
        random = mix(elements + np.uint64((step + 1) * _STEP & 0xFFFFFFFFFFFFFFFF))
        swap = step + ((random >> np.uint64(40)) % np.uint64(places - step)).astype(np.int64)
        place = swap.copy()
        for earlier in range(step - 1, -1, -1):   # where the place stood before each earlier swap
            place[place == drawn[earlier]] = earlier
        drawn.append(swap)
        offer = step + (random & np.uint64((1 << 40) - 1)).astype(np.float64) / (1 << 40)
        np.minimum.at(best, owner * places + place, offer)
        open_sets = best.reshape(sets, places).max(axis=1) >= step + 1
        going = open_sets[owner]
        if not going.all():
            elements, owner = elements[going], owner[going]
            drawn = [d[going] for d in drawn]
    return best.reshape(sets, places)
