"""Sorting one bucket of suffixes with a difference cover.

A difference cover is a set of residues modulo a period such that any two
places have one common shift, below the period, to places of the set.  Only the
suffixes at such places are ranked beforehand.  Two suffixes that agree on a
full period then compare by the ranks at their common shift, however long they
agree, and no suffix needs more memory than its place and its rank.
"""

from __future__ import annotations

import numpy as np

from tillstar.llm.blocks import loads, split_points

PERIOD, COVER = 13, (0, 1, 3, 9)
#: The bytes compared before ranks decide; at least a period.
HEAD = 16
#: By the residues of two places: their common shift into the cover.
SHIFT = np.array([[next(s for s in range(PERIOD) if (a + s) % PERIOD in COVER and (b + s) % PERIOD in COVER)
                   for b in range(PERIOD)] for a in range(PERIOD)])


def _refine(order: np.ndarray, new: np.ndarray, key) -> None:
    """Sort the members of each tie by ``key``; ``new`` marks where a tie starts."""
    tied = np.flatnonzero(~new | ~np.append(new[1:], True))
    group, members = np.cumsum(new)[tied], order[tied]
    keys = key(members)
    within = np.lexsort((keys, group))
    order[tied], keys = members[within], keys[within]
    new[tied[1:]] |= keys[1:] != keys[:-1]


def _sorted(eight: np.ndarray, at: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the places by their next ``depth`` bytes, and where a new value starts."""
    first = eight[at].byteswap()
    order = np.argsort(first)
    new = np.ones(len(at), bool)
    new[1:] = first[order[1:]] != first[order[:-1]]
    for step in range(8, depth, 8):
        _refine(order, new, lambda members, step=step: eight[at[members] + step].byteswap())
    return order, new


def suffix_order(text: np.ndarray, at: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``text`` in the order of their suffixes, at least ``width`` bytes deep.

    Also tells for each place in that order whether its next ``width`` bytes
    differ from those of the place before.
    """
    eight = loads(np.concatenate([text, np.zeros(2 * width + 2 * HEAD, np.uint8)]))
    order, new = _sorted(eight, at, HEAD)
    tied = np.flatnonzero(~new | ~np.append(new[1:], True))
    if not len(tied):
        return order, new

    near = np.zeros(len(text) + PERIOD, bool)
    for residue in COVER:
        near[at[order[tied]] + (residue - at[order[tied]]) % PERIOD] = True
    sample = np.flatnonzero(near)
    by_rank, apart = _sorted(eight, sample, width)
    rank = np.zeros(len(near), np.int32)
    rank[sample[by_rank]] = np.cumsum(apart)

    left, group = tied, np.cumsum(new)[tied]
    while len(left):
        cuts = split_points(group)
        sizes, members = np.diff(cuts), order[left]
        here, pivot = at[members], np.repeat(at[members[cuts[:-1] + sizes // 2]], sizes)
        shift = SHIFT[here % PERIOD, pivot % PERIOD]
        side = np.sign(rank[here + shift] - rank[pivot + shift])
        group = group * 3 + side
        within = np.argsort(group, kind="stable")
        order[left], group, side = members[within], group[within], side[within]
        cuts = split_points(group)
        sizes = np.diff(cuts)
        open_ = (side != 0) & (np.repeat(sizes, sizes) > 1)
        left, group = left[open_], np.repeat(np.arange(len(sizes)), sizes)[open_]

    a, b = at[order[tied[1:]]], at[order[tied[1:] - 1]]
    differ = np.zeros(len(a), bool)
    for step in [*range(0, width - 8, 8), width - 8]:
        differ |= eight[a + step] != eight[b + step]
    new[tied[1:]] |= differ
    return order, new
