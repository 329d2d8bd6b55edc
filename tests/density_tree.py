"""Brute-force cluster extraction from a minimum spanning tree (HDBSCAN's last steps).

Given the n-1 edges of the minimum spanning tree under mutual reachability
distance, build the single-linkage hierarchy, condense it with a minimum
cluster size, score clusters by stability (excess of mass) and select the
flat clustering, never the root (Campello, Moulavi and Sander, PAKDD 2013).
"""

from __future__ import annotations

import math


def _lambda(dist: float) -> float:
    return math.inf if dist <= 0 else 1.0 / dist


def condense_and_label(n: int, edges: list[tuple[float, int, int]], min_cluster_size: int) -> list[int]:
    """Labels 0..k-1 (numbered by smallest member) or -1 for noise, per vertex 0..n-1.

    ``edges`` are (weight, a, b) of a spanning tree over vertices 0..n-1.
    """
    if n == 0:
        return []
    if n == 1 or len(edges) != n - 1:
        return [-1] * n
    edges = sorted(edges)
    parent = list(range(2 * n - 1))
    size = [1] * n + [0] * (n - 1)
    children: dict[int, tuple[int, int]] = {}
    height: dict[int, float] = {}

    def find(x: int) -> int:
        root = x
        while parent[root] != root:
            root = parent[root]
        while parent[x] != root:
            parent[x], x = root, parent[x]
        return root

    for i, (w, a, b) in enumerate(edges):
        ra, rb = find(a), find(b)
        node = n + i
        children[node] = (ra, rb)
        height[node] = w
        size[node] = size[ra] + size[rb]
        parent[ra] = node
        parent[rb] = node
    root = 2 * n - 2

    def leaves(node: int):
        stack = [node]
        while stack:
            x = stack.pop()
            if x < n:
                yield x
            else:
                stack.extend(children[x])

    # Condensed tree rows: (parent cluster, child, lambda, child size).
    rows: list[tuple[int, int, float, int]] = []
    label = {root: n}
    next_label = n + 1
    stack = [root]
    while stack:
        node = stack.pop()
        left, right = children[node]
        lam = _lambda(height[node])
        here = label[node]
        big_left, big_right = size[left] >= min_cluster_size, size[right] >= min_cluster_size
        if big_left and big_right:
            for child in (left, right):
                label[child] = next_label
                rows.append((here, next_label, lam, size[child]))
                next_label += 1
                if child >= n:
                    stack.append(child)
        else:
            for child, big in ((left, big_left), (right, big_right)):
                if big:
                    label[child] = here
                    if child >= n:
                        stack.append(child)
                else:
                    rows.extend((here, leaf, lam, 1) for leaf in leaves(child))

    birth = {n: 0.0}
    for p, c, lam, s in rows:
        if c >= n:
            birth[c] = lam
    stability = {c: 0.0 for c in birth}
    for p, c, lam, s in rows:
        contribution = lam - birth[p]
        if math.isnan(contribution):
            contribution = 0.0
        elif math.isinf(contribution):
            contribution = 1e300
        stability[p] += contribution * s

    kids: dict[int, list[int]] = {}
    for p, c, lam, s in rows:
        if c >= n:
            kids.setdefault(p, []).append(c)
    selected = {c: True for c in stability if c != n}
    for node in sorted(stability, reverse=True):
        if node == n:
            continue
        sub = sum(stability[c] for c in kids.get(node, []))
        if sub > stability[node]:
            selected[node] = False
            stability[node] = sub
        else:
            todo = list(kids.get(node, []))
            while todo:
                d = todo.pop()
                selected[d] = False
                todo.extend(kids.get(d, []))

    up = {c: p for p, c, lam, s in rows}
    chosen = {c for c, keep in selected.items() if keep}
    out = [-1] * n
    for v in range(n):
        c = up.get(v)
        while c is not None and c not in chosen:
            c = up.get(c)
        if c is not None:
            out[v] = c
    first_member: dict[int, int] = {}
    for v, c in enumerate(out):
        if c != -1 and c not in first_member:
            first_member[c] = v
    renumber = {c: i for i, c in enumerate(sorted(first_member, key=first_member.get))}
    return [renumber[c] if c != -1 else -1 for c in out]
