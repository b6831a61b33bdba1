"""A join of similar sets along a prefix tree.

Elements are put into one order, the most frequent first, so that sets which begin
alike share a path from the root.  A walk down the tree counts the overlap of the path
with all sets at once, and every set below a node inherits that count.  A subtree is
left when no set in it can still reach the required overlap with any other, or when
everything it could connect is connected already.
"""

from __future__ import annotations

import numpy as np

#: Sets that hold an element from which on it counts as frequent, and memory for the table of these.
OFTEN, FREQUENT_BYTES = 16, 64 << 20


def components_of(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the smallest position of a set connected to it.

    Sets are connected when their Jaccard similarity is ``percent`` / 100 or more, and
    through each other.  Elements of a set are distinct; empty sets stay alone.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    owner = np.repeat(np.arange(n, dtype=np.int32), sizes)
    _, codes, counts = np.unique(np.concatenate([*sets, np.empty(0, np.uint64)]), return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), dtype=np.int32)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    codes = rank[codes]
    order = np.lexsort((codes, owner))
    ends = np.cumsum(sizes)
    ordered = np.split(codes[order], ends[:-1])
    holders_order = np.argsort(codes, kind="stable")
    holders = np.split(owner[holders_order], np.cumsum(np.sort(counts)[::-1])[:-1]) if len(counts) else []

    # Which sets hold each of the most frequent elements, as rows of bytes.
    frequent = np.zeros((min(int((counts >= OFTEN).sum()), FREQUENT_BYTES // max(1, n)), n), dtype=np.uint8)
    for code, row in enumerate(frequent):
        row[holders[code]] = 1

    tree = sorted((i for i in range(n) if sizes[i]), key=lambda i: ordered[i].tolist())
    component = np.arange(n)
    stack = [(0, len(tree), 0, np.zeros(n, dtype=np.int32))] if tree else []
    while stack:
        low, high, depth, overlap = stack.pop()
        below = tree[low:high]
        first, last = ordered[below[0]], ordered[below[-1]]
        shared = min(len(first), len(last))
        differ = np.flatnonzero(first[depth:shared] != last[depth:shared])
        deeper = depth + int(differ[0]) if len(differ) else shared
        overlap = overlap.copy()
        run = first[depth:deeper]
        cut = int(np.searchsorted(run, len(frequent)))
        for some in range(0, cut, 255):  # as many as a byte can count
            overlap += np.add.reduce(frequent[run[some : min(cut, some + 255)]], axis=0, dtype=np.uint8)
        for code in run[cut:]:
            overlap[holders[code]] += 1
        # The rest of the longest set below could all be shared; what the path holds alone stays alone.
        best = np.minimum(overlap + sizes[below].max() - deeper, sizes)
        able = 100 * best >= percent * (sizes + deeper - overlap)
        reached = component[able]
        if not len(reached) or (reached == reached[0]).all() and (component[below] == reached[0]).all():
            continue
        if len(first) == deeper:
            own = below[0]
            similar = 100 * overlap >= percent * (sizes + deeper - overlap)
            joined = np.unique(component[similar & (sizes > 0)])
            component[np.isin(component, joined)] = joined.min(initial=component[own])
        while low < high and len(ordered[tree[low]]) == deeper:
            low += 1
        start = low
        while start < high:
            step, code = start + 1, ordered[tree[start]][deeper]
            while step < high and ordered[tree[step]][deeper] == code:
                step += 1
            stack.append((start, step, deeper, overlap))
            start = step
    return component
