"""Graph jobs against brute-force walks over small invented edge lists."""

from collections import deque

from bugferry.operators import graph


def brute_roots(edges):
    outs = {}
    for d, t in set(edges):
        outs.setdefault(d, set()).add(t)
    res = {}
    for d in outs:
        seen, cur, hops = [d], d, 0
        while True:
            if len(outs[cur]) > 1:
                res[d] = (None, None, False)
                break
            (nxt,) = outs[cur]
            hops += 1
            if nxt not in outs:
                res[d] = (nxt, hops, False)
                break
            if nxt in seen:
                res[d] = (None, None, True)
                break
            seen.append(nxt)
            cur = nxt
    return res


def test_chain_roots_match_a_walk(spark):
    # Invented duplicate edges (dupe, dupe_of): a chain, a cycle with a tail, a self-loop,
    # an ambiguous dupe and a chain through it, and repeated edges.
    edges = [(1, 2), (2, 3), (3, 4), (10, 11), (11, 12), (12, 10), (13, 10), (20, 20),
             (30, 31), (30, 32), (33, 30), (1, 2), (40, 4)]
    df = spark.createDataFrame([(t, d) for d, t in edges], "dupe_of bigint, dupe bigint")
    got = {r.dupe: (r.root, r.hops, r.cycle) for r in graph.duplicate_chain_roots(df).collect()}
    assert got == brute_roots(edges)


def test_chain_roots_with_null_links(spark):
    # Invented rows (dupe_of, dupe): 50 links to nothing and 51 chains into it; a row with
    # no dupe names nothing; 7 is a plain duplicate of 8.
    rows = [(None, 50), (50, 51), (7, None), (8, 7)]
    df = spark.createDataFrame(rows, "dupe_of bigint, dupe bigint")
    got = {r.dupe: (r.root, r.hops, r.cycle) for r in graph.duplicate_chain_roots(df).collect()}
    assert got == {50: (None, None, False), 51: (None, None, False), 7: (8, 1, False)}


def brute_closure(edges):
    adj = {}
    for a, b in set(edges):
        adj.setdefault(a, set()).add(b)
    out = {}
    for src in adj:
        dist = {}
        q = deque((n, 1) for n in adj[src])
        while q:
            n, d = q.popleft()
            if n in dist:
                continue
            dist[n] = d
            for m in adj.get(n, ()):
                if m not in dist:
                    q.append((m, d + 1))
        for n, d in dist.items():
            out[(src, n)] = d
    return out


def test_dependency_closure_matches_bfs(spark):
    # Invented export records: depends-on lists with padding, a cycle, junk ids and a repeat.
    records = [
        ("f", 0, " 1", [" 2", "3"]), ("f", 1, "2", ["4"]), ("f", 2, "4", ["1", "x"]),
        ("f", 3, "5", ["6"]), ("g", 0, "1", ["2"]), ("g", 1, "abc", ["1"]), ("g", 2, "7", []),
    ]
    df = spark.createDataFrame(records, "export_file string, record_pos bigint, bug_id string, dependson array<string>")
    got = {(r.bug, r.dep): r.depth for r in graph.dependency_closure(df).collect()}
    edges = [(1, 2), (1, 3), (2, 4), (4, 1), (5, 6)]
    assert got == brute_closure(edges)


def test_graph_jobs_match_brute_force_on_the_tables(spark, sf001, odd):
    import re

    from bugferry import jobs
    from bugferry.sources.tables import Tables

    for base in (sf001, odd):
        t = Tables(spark, base)
        edges = [(r.dupe, r.dupe_of) for r in t.duplicates.collect()]
        got = {r.dupe: (r.root, r.hops, r.cycle) for r in jobs.duplicate_chain_roots(spark, base).collect()}
        assert got == brute_roots(edges)
        deps = []
        for r in t.xml_bugs.select("bug_id", "dependson").collect():
            b = (r.bug_id or "").strip(" \t\n\r\f\v")
            for d in r.dependson or []:
                d = (d or "").strip(" \t\n\r\f\v")
                if re.fullmatch("[0-9]{1,18}", b) and re.fullmatch("[0-9]{1,18}", d):
                    deps.append((int(b), int(d)))
        got_c = {(r.bug, r.dep): r.depth for r in jobs.dependency_closure(spark, base).collect()}
        assert got_c == brute_closure(deps)
