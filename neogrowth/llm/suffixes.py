"""Sorting text positions by the bytes that follow them: multikey quicksort, then blind tries."""

from __future__ import annotations

import numpy as np

# Positions that still share this many bytes are sorted by blind tries.
SHALLOW = 24


def _blind_sort(strings: list[bytes]) -> list[list[int]]:
    """Indices of equal-length ``strings`` in lexical order, equal strings together.

    A blind trie keeps only the byte at which its branches part.  A new string first follows those bytes
    alone to some leaf; one comparison with that leaf then shows where it really parts.
    """
    width = len(strings[0])
    root: list = [0, strings[0], [0]]  # leaf: 0, string, indices; branch: depth + 1, {byte: node}
    for i, string in enumerate(strings[1:], 1):
        node = root
        while node[0]:
            node = node[1].get(string[node[0] - 1]) or next(iter(node[1].values()))
        differ = int.from_bytes(string) ^ int.from_bytes(node[1])
        if not differ:
            node[2].append(i)
            continue
        shared, other = width - (differ.bit_length() + 7) // 8, node[1]
        above, node = None, root
        while node[0] and node[0] - 1 < shared:
            above, node = node, node[1][string[node[0] - 1]]
        leaf = [0, string, [i]]
        if node[0] - 1 == shared:
            node[1][string[shared]] = leaf
            continue
        branch = [shared + 1, {other[shared]: node, string[shared]: leaf}]
        if above:
            above[1][string[above[0] - 1]] = branch
        else:
            root = branch
    groups, todo = [], [root]
    while todo:
        node = todo.pop()
        if node[0]:
            todo += [node[1][byte] for byte in sorted(node[1], reverse=True)]
        else:
            groups.append(node[2])
    return groups


def sort_positions(text: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """``(order, first)``: ``starts`` in order of the ``width`` bytes that follow, and whether each differs from the one before.

    Eight bytes at a time are compared as one letter, for all open groups at once, down to ``SHALLOW``
    bytes; the groups with a longer common prefix are few and go through a blind trie each.
    """
    order = np.arange(len(starts))
    first = np.zeros(len(starts), bool)
    first[:1] = True
    open_ = np.arange(len(starts))
    for depth in range(0, min(SHALLOW, width), 8):
        if not len(open_):
            break
        span = np.arange(depth, min(depth + 8, width))
        letters = np.zeros((len(open_), 8), np.uint8)
        letters[:, : len(span)] = text[starts[order[open_]][:, None] + span]
        key = letters.view(">u8").ravel().astype(np.uint64)
        group = np.cumsum(first)[open_]
        by = np.lexsort((key, group))
        order[open_], key = order[open_][by], key[by]
        first[open_[1:]] |= key[1:] != key[:-1]
        alone = first & np.append(first[1:], True)
        open_ = open_[~alone[open_]]
    if width > SHALLOW and len(open_):
        heads = open_[first[open_]]
        ends = np.append(np.flatnonzero(first), len(first))
        raw = text.tobytes()
        for head, end in zip(heads.tolist(), ends[np.searchsorted(ends, heads, side="right")].tolist()):
            members = order[head:end]
            groups = _blind_sort([raw[s : s + width] for s in starts[members].tolist()])
            order[head:end] = members[[i for g in groups for i in g]]
            at = head
            for g in groups:
                first[at] = True
                at += len(g)
    return order, first
