"""Finding the days on which something clusters, and whether chance explains it.

Events are a part of all reports. A window of days has a cluster where it holds more of the events
than its share of all reports; how far it stands out is its log likelihood ratio. The chance of any
window standing out as much is found by drawing the same number of events from all reports at random.
Only days with events can begin or end the best window, so the days between them need no look.
"""

from dataclasses import dataclass

import numpy as np

FIRST_DRAWS, MOST_DRAWS = 500, 2500


def log_ratio(c, e, total):
    """How far ``c`` of ``total`` events stand out where ``e`` are expected; 0 if not above that."""
    c, e = np.asarray(c, float), np.asarray(e, float)
    with np.errstate(divide="ignore", invalid="ignore"):
        inside = c * np.log(c / e)
        outside = np.where(c < total, (total - c) * np.log((total - c) / (total - e)), 0.0)
    return np.where(c > e, inside + outside, 0.0)


@dataclass
class Calendar:
    """The days with reports, as sorted numbers, and how many each has."""
    days: np.ndarray
    reports: np.ndarray

    def __post_init__(self):
        self.before = np.append(0, np.cumsum(self.reports))
        self.total = int(self.before[-1])

    def count(self, first, last):
        return self.before[np.searchsorted(self.days, last, "right")] - self.before[np.searchsorted(self.days, first)]

    def windows(self, longest: int) -> list[np.ndarray]:
        """For each number of further days, the reports of the windows that begin at each day; -1 where
        days without reports make the window longer than ``longest``."""
        out = []
        for k in range(min(longest, len(self.days))):
            at = np.arange(len(self.days) - k)
            out.append(np.where(self.days[at + k] - self.days[at] < longest, self.before[at + k + 1] - self.before[at], -1))
        return out


def best_window(days: np.ndarray, counts: np.ndarray, calendar: Calendar, longest: int):
    """``(ratio, first day, last day, events, expected)`` of the window of up to ``longest`` days that
    stands out most; of equal ones the shortest, then the earliest. None if no window stands out.
    ``days`` are the sorted days with events."""
    before, total = np.append(0, np.cumsum(counts)), counts.sum()
    best = None
    for k in range(min(longest, len(days))):
        at = np.arange(len(days) - k)
        at = at[days[at + k] - days[at] < longest]
        if not len(at):
            break
        first, last, c = days[at], days[at + k], before[at + k + 1] - before[at]
        e = total * calendar.count(first, last) / calendar.total
        ratio = log_ratio(c, e, total)
        i = np.lexsort((first, last - first, -ratio))[0]
        found = (float(ratio[i]), int(first[i]), int(last[i]), int(c[i]), float(e[i]))
        if found[0] > 0 and (best is None or (-found[0], found[2] - found[1], found[1]) < (-best[0], best[2] - best[1], best[1])):
            best = found
    return best


def chance_of(ratio: float, events: int, calendar: Calendar, longest: int, seed: int = 0) -> float:
    """The chance that ``events`` of the calendar's reports, drawn at random, have a window that stands
    out by ``ratio`` or more, within about 0.04. The calendar may hold up to 10^9 reports."""
    windows = calendar.windows(longest)
    # The fewest events with which a window of so many reports stands out enough.
    sizes = np.unique(np.concatenate([w[w > 0] for w in windows]))
    expected = events * sizes / calendar.total
    most = np.minimum(sizes, events)
    low, high = np.floor(expected).astype(np.int64), most + 1
    while np.any(open_ := high - low > 1):
        middle = (low + high) // 2
        enough = log_ratio(middle, expected, events) >= ratio * (1 - 1e-12)
        low, high = np.where(open_ & ~enough, middle, low), np.where(open_ & enough, middle, high)
    never = np.iinfo(np.int64).max
    needed = np.where(high <= most, high, never)
    needed = [np.where(w > 0, needed[np.searchsorted(sizes, np.maximum(w, sizes[0]))], never) for w in windows]
    rng, hits, drawn, wanted = np.random.default_rng([seed, events]), 0, 0, FIRST_DRAWS
    while drawn < wanted:
        n = min(wanted - drawn, FIRST_DRAWS)
        found = np.zeros((len(calendar.days) + 1, n), np.int64)
        np.cumsum(rng.multivariate_hypergeometric(calendar.reports, events, n, method="marginals").T, axis=0, out=found[1:])
        hit = np.zeros(n, bool)
        for k, least in enumerate(needed):
            at = np.flatnonzero(least < never)
            if len(at):
                hit |= (found[at + k + 1] - found[at] >= least[at, None]).any(axis=0)
        hits += int(hit.sum())
        drawn += n
        if drawn == FIRST_DRAWS:                  # chances near one half need more draws than others
            near = (hits + 2) / (drawn + 4)
            wanted = max(FIRST_DRAWS, int(4 * near * (1 - near) * MOST_DRAWS))
    return hits / drawn
