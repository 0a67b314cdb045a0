"""Plain-Python versions of the graph jobs, used to check the Spark results on small inputs."""

from __future__ import annotations

import re
from collections import defaultdict


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def sin_digits(s):
    if s is None:
        return None
    d = re.sub("[^0-9]", "", s)
    return d if len(d) == 9 else None


def norm_name(s: str) -> str:
    return re.sub(r"\s+", " ", s).strip(" ").upper()


def fuzzy_pairs(rows, max_edits=2):
    """rows: (app_id, full_name, sin_hash, street_address, postal_code); every pair of every block compared."""
    recs = set()
    for app, full, sin, street, postal in rows:
        if app is None or full is None:
            continue
        recs.add((app, norm_name(full), sin_digits(sin), street, postal))
    blocks = defaultdict(list)
    for r in recs:
        if r[2] is not None:
            blocks[("S", r[2])].append(r)
        if r[3] is not None and r[4] is not None:
            blocks[("D", r[3], r[4])].append(r)
    out = {}
    for members in blocks.values():
        for x in members:
            for y in members:
                if x[0] >= y[0]:
                    continue
                same_sin = x[2] is not None and x[2] == y[2]
                same_addr = x[3] is not None and x[4] is not None and x[3] == y[3] and x[4] == y[4]
                ini = x[1][:1] == y[1][:1] and x[1].split(" ")[-1] == y[1].split(" ")[-1]
                dist = levenshtein(x[1], y[1])
                if not (ini or dist <= max_edits):
                    continue
                key = (x[0], y[0])
                a = out.get(key, (False, False, False, 10 ** 9))
                out[key] = (a[0] or same_sin, a[1] or same_addr, a[2] or ini, min(a[3], dist))
    return out


def components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(set)
    for x in list(parent):
        groups[find(x)].add(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def pagerank(pairs, seeds, rounds=30, restart=0.15):
    nbrs = defaultdict(set)
    for a, ip in pairs:
        nbrs[("A", a)].add(("I", ip))
        nbrs[("I", ip)].add(("A", a))
    s = {n: 1.0 / len(seeds) for n in seeds} if seeds else {}
    r = dict(s)
    for _ in range(rounds):
        nxt = defaultdict(float)
        for n, v in r.items():
            for m in nbrs[n]:
                nxt[m] += (1 - restart) * v / len(nbrs[n])
        for n, v in s.items():
            nxt[n] += restart * v
        r = nxt
    return r
