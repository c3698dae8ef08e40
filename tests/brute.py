"""Plain-Python graph algorithms used as brute-force references in tests."""

from __future__ import annotations

from collections import defaultdict, deque


def components(vertices, edges):
    parent = {v: v for v in vertices}
    for a, b in edges:
        parent.setdefault(a, a)
        parent.setdefault(b, b)

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in parent:
        groups[find(v)].append(v)
    out = {}
    for members in groups.values():
        m = min(members)
        for v in members:
            out[v] = (m, len(members))
    return out


def strong_components(vertices, edges):
    succ = defaultdict(set)
    for a, b in edges:
        succ[a].add(b)
    index, low, on_stack, stack, out = {}, {}, set(), [], {}
    counter = [0]
    nodes = set(vertices) | {a for a, _ in edges} | {b for _, b in edges}
    for root in sorted(nodes):
        if root in index:
            continue
        work = [(root, iter(sorted(succ[root])))]
        index[root] = low[root] = counter[0]
        counter[0] += 1
        stack.append(root)
        on_stack.add(root)
        while work:
            v, it = work[-1]
            advanced = False
            for w in it:
                if w not in index:
                    index[w] = low[w] = counter[0]
                    counter[0] += 1
                    stack.append(w)
                    on_stack.add(w)
                    work.append((w, iter(sorted(succ[w]))))
                    advanced = True
                    break
                if w in on_stack:
                    low[v] = min(low[v], index[w])
            if advanced:
                continue
            work.pop()
            if work:
                low[work[-1][0]] = min(low[work[-1][0]], low[v])
            if low[v] == index[v]:
                comp = []
                while True:
                    w = stack.pop()
                    on_stack.discard(w)
                    comp.append(w)
                    if w == v:
                        break
                m = min(comp)
                for w in comp:
                    out[w] = (m, len(comp))
    return out


def pagerank(vertices, edges, alpha=0.85, iters=300):
    nodes = sorted(set(vertices) | {a for a, _ in edges} | {b for _, b in edges})
    n = len(nodes)
    out = defaultdict(float)
    w = defaultdict(float)
    for a, b in edges:
        out[a] += 1
        w[(a, b)] += 1
    r = {v: 1.0 / n for v in nodes}
    for _ in range(iters):
        dangling = sum(r[v] for v in nodes if out[v] == 0)
        new = {v: (1 - alpha) / n + alpha * dangling / n for v in nodes}
        for (a, b), x in w.items():
            new[b] += alpha * r[a] * x / out[a]
        r = new
    return r


def core_numbers(edges):
    nbrs = defaultdict(set)
    ends = set()
    for a, b in edges:
        ends |= {a, b}
        if a != b:
            nbrs[a].add(b)
            nbrs[b].add(a)
    deg = {v: len(nbrs[v]) for v in ends}
    core = {}
    remaining = set(ends)
    k = 0
    while remaining:
        k = max(k, min(deg[v] for v in remaining))
        queue = [v for v in remaining if deg[v] <= k]
        while queue:
            v = queue.pop()
            if v not in remaining:
                continue
            remaining.discard(v)
            core[v] = k
            for u in nbrs[v]:
                if u in remaining:
                    deg[u] -= 1
                    if deg[u] <= k:
                        queue.append(u)
    return core


def bfs(edges, sources, max_hops=None):
    nbrs = defaultdict(set)
    ends = set()
    for a, b in edges:
        ends |= {a, b}
        if a != b:
            nbrs[a].add(b)
            nbrs[b].add(a)
    best = {}
    frontier = deque()
    for s in sorted(set(sources) & ends):
        best[s] = (0, s)
        frontier.append(s)
    while frontier:
        v = frontier.popleft()
        d, origin = best[v]
        if max_hops is not None and d >= max_hops:
            continue
        for u in nbrs[v]:
            cand = (d + 1, origin)
            if u not in best:
                best[u] = cand
                frontier.append(u)
            elif best[u][0] == d + 1 and origin < best[u][1]:
                best[u] = cand
    return best
