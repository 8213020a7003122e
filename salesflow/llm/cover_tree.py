"""Cover trees for inner-product search, on numpy arrays.

Every vector gets one more coordinate that brings it to the norm of the longest, so
all lie on a sphere and a query's inner product with them depends on the angle alone.
A node covers its rows within an angle; each level's angle is a fixed share of
the one above.  By the triangle inequality, the angle between query and centre bounds
the inner product of all rows below, from above and from below.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LEAF = 256  # rows up to which a node is not split
PART = 32  # least mean size of a node's parts; a node that would fall into smaller ones is scanned whole
SHRINK = 0.8  # covering angle of a level, as a share of the level above
SLACK = 1e-7  # of the largest possible inner product, for rounding


class CoverTree(NamedTuple):
    """Rows in the order of the nodes.  Each node is a run of rows that begins with
    its centre; its children follow each other, and a leaf has none."""
    vectors: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    norm: float
    start: np.ndarray
    end: np.ndarray
    angle: np.ndarray  # largest angle between the centre and a row
    child: np.ndarray  # first child
    children: np.ndarray  # number of children
    pure: np.ndarray  # whether all rows have the same label


def _angles(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Angles between unit vectors, from their distance, which is exact for small ones."""
    return 2 * np.arcsin(np.minimum(np.sqrt(np.square(vectors - centre).sum(axis=1)) / 2, 1))


def build(vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> CoverTree:
    """A tree over at least one vector."""
    squares = np.square(vectors).sum(axis=1)
    norm = float(np.sqrt(squares.max()))
    unit = np.column_stack([vectors, np.sqrt(squares.max() - squares)]) / (norm or 1)
    order = np.arange(len(ids))
    nodes = [[0, len(ids), float(_angles(unit, unit[0]).max()), 0, 0]]
    for node in nodes:  # grows while it is read: level by level
        start, end, angle = node[:3]
        if end - start <= LEAF or angle < 1e-6:
            continue
        rows, parts = order[start:end], []
        while len(rows) and len(parts) * PART <= end - start:
            away = _angles(unit[rows], unit[rows[0]])
            near = away <= angle * SHRINK
            parts.append((rows[near], float(away[near].max())))
            rows = rows[~near]
        if len(parts) * PART > end - start:
            continue
        node[3:] = len(nodes), len(parts)
        order[start:end] = np.concatenate([part for part, _ in parts])
        for part, reach in parts:
            nodes.append([start, start + len(part), reach, 0, 0])
            start += len(part)
    start, end, angle, child, children = (np.array(c) for c in zip(*nodes))
    labels = labels[order]
    changes = np.concatenate([[0], np.cumsum(labels[1:] != labels[:-1])])
    return CoverTree(vectors[order], ids[order], labels, norm, start, end, angle, child, children, changes[start] == changes[end - 1])


def _placed(group: np.ndarray, *order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorts by ``group``, then by ``order``; the place of each sorted row in its group."""
    rows = np.lexsort((*order[::-1], group))
    return rows, np.arange(len(rows)) - np.searchsorted(group[rows], group[rows])


def best_in_window(tree: CoverTree, queries: np.ndarray, count: int, label: np.ndarray, same_label: bool, besides: np.ndarray,
                   least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each of ``queries``, the ``count`` best rows from ``least`` to ``most``, higher
    ones first, ties by id: number of the query, id and inner product.  Rows have the
    query's ``label``, or with ``same_label`` false another one, and not its id ``besides``.

    Each query descends best first, in growing steps: its nodes with the highest bounds
    are opened until no other can hold a better row.  Nodes outside the window are
    skipped.  Queries that open a node in the same step share one matrix product.
    """
    scale = tree.norm * np.sqrt(np.square(queries).sum(axis=1))
    asked, nodes, bounds = np.arange(len(queries)), np.zeros(len(queries), int), np.full(len(queries), np.inf)
    best = np.empty(0, int), np.empty(0, "i8"), np.empty(0)
    least = least.copy()  # rises to the last of the best
    step = 8
    while len(asked):
        first, place = _placed(asked, -bounds)
        now, later = first[place < step], first[place >= step]
        now = now[np.argsort(nodes[now], kind="stable")]
        found, opened = [best], [(asked[later], nodes[later], bounds[later])]
        step *= 2
        for together in np.split(now, np.flatnonzero(np.diff(nodes[now])) + 1):
            node, who = nodes[together[0]], asked[together]
            if tree.children[node] == 0:
                rows = slice(tree.start[node], tree.end[node])
                scores = queries[who] @ tree.vectors[rows].T
                fits = (scores >= least[who, None]) & (scores <= most[who, None])
                fits &= ((tree.labels[rows] == label[who, None]) == same_label) & (tree.ids[rows] != besides[who, None])
                if np.count_nonzero(fits) > count * len(who):
                    fits &= scores >= np.partition(np.where(fits, scores, -np.inf), -count, axis=1)[:, -count, None]
                query, row = np.nonzero(fits)
                found.append((who[query], tree.ids[rows][row], scores[fits]))
            else:
                below = np.arange(tree.child[node], tree.child[node] + tree.children[node])
                size, reach = scale[who, None], tree.angle[below]
                angle = np.arccos(np.clip(queries[who] @ tree.vectors[tree.start[below]].T / np.where(size, size, 1), -1, 1))
                upper = size * (np.cos(np.maximum(angle - reach, 0)) + SLACK)
                lower = size * (np.cos(np.minimum(angle + reach, np.pi)) - SLACK)
                useful = (upper >= least[who, None]) & (lower <= most[who, None])
                useful &= ~tree.pure[below] | ((tree.labels[tree.start[below]] == label[who, None]) == same_label)
                query, child = np.nonzero(useful)
                opened.append((who[query], below[child], upper[useful]))
        query, ids, scores = (np.concatenate(c) for c in zip(*found))
        first, place = _placed(query, -scores, ids)
        first, last = first[place < count], first[place == count - 1]
        best = query[first], ids[first], scores[first]
        least[query[last]] = scores[last]
        asked, nodes, bounds = (np.concatenate(c) for c in zip(*opened))
        open_still = bounds >= least[asked]
        asked, nodes, bounds = asked[open_still], nodes[open_still], bounds[open_still]
    return best
