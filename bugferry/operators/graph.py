"""Link graphs: duplicate chains and depends-on closure, as iterative joins.

Each round is one join of the current frontier with the edges; the state is checkpointed
to the shared folder between rounds, so lineage stays short and a lost executor costs one
round. Rounds grow with the longest path (closure) or its logarithm (chain roots).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bugferry import workspace
from bugferry.functions import text
from bugferry.operators.snapshot import SOURCE_IDS_CTE, current_issues, source_ids
from bugferry.sources.scans import xml_records


def duplicate_chain_roots(duplicates: DataFrame) -> DataFrame:
    """Per distinct dupe: the bug its chain ends at, the hops, and whether it loops.

    Pointer jumping: every unresolved dupe points ``hops`` edges ahead and doubles its reach
    each round, so a chain of length L resolves in about log2(L) rounds. A dupe with two
    targets, or whose chain reaches one, is ambiguous (root null, not a cycle); a link to a
    null target has root and hops null. Whatever is still unresolved when a round resolves
    nothing more is on or leads into a cycle.
    """
    spark = duplicates.sparkSession
    edges = duplicates.filter(F.col("dupe").isNotNull()).select("dupe", "dupe_of").distinct()
    nodes = edges.groupBy("dupe").agg(
        F.count(F.lit(1)).alias("_outs"), F.first("dupe_of").alias("_to")
    )
    # status: 'root' (ptr is the end), 'amb' (ambiguous), 'walk' (ptr is another dupe).
    is_dupe = nodes.select(F.col("dupe").alias("_d"))
    state = nodes.join(is_dupe, F.col("_to") == F.col("_d"), "left").select(
        "dupe",
        F.col("_to").alias("ptr"),
        F.lit(1).alias("hops"),
        F.when(F.col("_outs") > 1, F.lit("amb"))
        .when(F.col("_d").isNull(), F.lit("root"))
        .otherwise(F.lit("walk"))
        .alias("status"),
    )
    state = workspace.cut_lineage(spark, state)
    # Only unresolved dupes are stepped and written again.
    settled, walking = state.filter("status <> 'walk'"), state.filter("status = 'walk'")
    left = walking.count()
    while left:
        ahead = settled.unionByName(walking).select(
            F.col("dupe").alias("_n"),
            F.col("ptr").alias("_nptr"),
            F.col("hops").alias("_nh"),
            F.col("status").alias("_ns"),
        )
        stepped = walking.join(ahead, F.col("ptr") == F.col("_n")).select(
            "dupe",
            F.col("_nptr").alias("ptr"),
            (F.col("hops") + F.col("_nh")).alias("hops"),
            F.col("_ns").alias("status"),
        )
        stepped = workspace.cut_lineage(spark, stepped)
        settled = settled.unionByName(stepped.filter("status <> 'walk'"))
        walking = stepped.filter("status = 'walk'")
        before, left = left, walking.count()
        if left == before:
            break
    state = settled.unionByName(walking)
    return state.select(
        "dupe",
        F.when(F.col("status") == "root", F.col("ptr")).alias("root"),
        F.when((F.col("status") == "root") & F.col("ptr").isNotNull(), F.col("hops")).cast("int").alias("hops"),
        (F.col("status") == "walk").alias("cycle"),
    )


def redirect_old_bugs(bugs: DataFrame, duplicates: DataFrame, issues: DataFrame) -> DataFrame:
    """The destination issue that each old bug link should lead to: bug_id, issue_number, hops.

    A bug's own issue comes first (the least number of several). A bug without one follows its
    duplicate links to the first bug that has one. Bugs with an issue end a chain, so their own
    links are left out and the issue sought is that of the chain's end; both columns are null if
    the end has none or the chain is a cycle.
    """
    own = source_ids(current_issues(issues)).filter("source_id IS NOT NULL")
    own = own.groupBy("source_id").agg(F.min("issue_number").alias("_issue"))
    links = duplicates.join(own, F.col("dupe").cast("string") == F.col("source_id"), "left_anti")
    ends = duplicate_chain_roots(links).select("dupe", "root", F.col("hops").alias("_hops"))
    there = own.select(F.col("source_id").alias("_end"), F.col("_issue").alias("_other"))
    j = (
        bugs.select("bug_id").distinct()
        .join(own, F.col("bug_id").cast("string") == F.col("source_id"), "left")
        .join(ends, F.col("bug_id") == F.col("dupe"), "left")
        .join(there, F.col("root").cast("string") == F.col("_end"), "left")
    )
    hops = F.when(F.col("_issue").isNotNull(), F.lit(0)).when(F.col("_other").isNotNull(), F.col("_hops"))
    return j.select("bug_id", F.coalesce("_issue", "_other").alias("issue_number"), hops.cast("int").alias("hops"))


def depends_edges(xml: DataFrame) -> DataFrame:
    """Distinct (bug, dep) pairs from every record's depends-on list, numeric ids only."""
    r = xml_records(xml).select(
        text.strip_ws(F.col("bug_id")).alias("_b"), F.explode("dependson").alias("_d")
    ).select("_b", text.strip_ws(F.col("_d")).alias("_d"))
    pairs = r.select(text.whole_number(F.col("_b")).alias("bug"), text.whole_number(F.col("_d")).alias("dep"))
    return pairs.filter("bug IS NOT NULL AND dep IS NOT NULL").distinct()


def dependency_closure(xml: DataFrame) -> DataFrame:
    """Every (bug, dep) with a depends-on path from bug to dep, and the shortest length.

    Semi-naive breadth-first search from all bugs at once: each round extends only the
    pairs found in the previous round by one edge and writes those not yet known. It ends when
    a round finds none.
    """
    spark = xml.sparkSession
    edges = workspace.cut_lineage(spark, depends_edges(xml))
    path, depth = workspace.scratch_dir(spark, "dependency_closure"), 1
    edges.write.parquet(f"{path}/depth=1")
    while True:
        pairs = spark.read.schema("bug bigint, dep bigint")
        known = pairs.parquet(*[f"{path}/depth={d}" for d in range(1, depth + 1)])
        e = edges.select(F.col("bug").alias("_from"), F.col("dep").alias("_to"))
        step = (
            pairs.parquet(f"{path}/depth={depth}")
            .join(e, F.col("dep") == F.col("_from"))
            .select("bug", F.col("_to").alias("dep"))
            .distinct()
        )
        depth += 1
        step.join(known, ["bug", "dep"], "left_anti").write.parquet(f"{path}/depth={depth}")
        if pairs.parquet(f"{path}/depth={depth}").isEmpty():
            return spark.read.schema("bug bigint, dep bigint, depth int").parquet(path)


# ---- reference SQL (DuckDB) over the same tables, used to test the operators above ----------

# Walks each chain one edge at a time, remembering the bugs already on it.
DUPLICATE_CHAIN_ROOTS_SQL = r"""
WITH RECURSIVE
links AS (SELECT DISTINCT dupe, dupe_of FROM duplicates WHERE dupe IS NOT NULL),
node AS (SELECT dupe, count(*) AS outs, min(dupe_of) AS nxt FROM links GROUP BY dupe),
walk(start, cur, hops, path, fin) AS (
  SELECT dupe, dupe, 0, [dupe], CAST(NULL AS VARCHAR) FROM node
  UNION ALL
  SELECT w.start, n.nxt, w.hops + 1, list_append(w.path, n.nxt),
         CASE WHEN n.outs > 1 THEN 'ambiguous'
              WHEN n.nxt IS NULL THEN 'nowhere'
              WHEN list_contains(w.path, n.nxt) THEN 'cycle'
              WHEN m.dupe IS NULL THEN 'root' END
  FROM walk w JOIN node n ON n.dupe = w.cur LEFT JOIN node m ON m.dupe = n.nxt
  WHERE w.fin IS NULL)
SELECT start AS dupe,
       CASE WHEN fin = 'root' THEN cur END AS root,
       CAST(CASE WHEN fin = 'root' THEN hops END AS INTEGER) AS hops,
       fin = 'cycle' AS cycle
FROM walk WHERE fin IS NOT NULL"""

# Every path length up to the number of edges, then the shortest per pair.
DEPENDENCY_CLOSURE_SQL = r"""
WITH RECURSIVE
ids AS (
  SELECT regexp_replace(bug_id, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS b,
         regexp_replace(d, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS d
  FROM (SELECT bug_id, unnest(dependson) AS d FROM xml_bugs)),
edges AS (
  SELECT DISTINCT CAST(b AS BIGINT) AS bug, CAST(d AS BIGINT) AS dep FROM ids
  WHERE regexp_full_match(b, '[0-9]+') AND regexp_full_match(d, '[0-9]+')),
reach(bug, dep, depth) AS (
  SELECT bug, dep, 1 FROM edges
  UNION
  SELECT r.bug, e.dep, r.depth + 1 FROM reach r JOIN edges e ON e.bug = r.dep
  WHERE r.depth < (SELECT count(*) FROM edges))
SELECT bug, dep, CAST(min(depth) AS INTEGER) AS depth FROM reach GROUP BY bug, dep"""

# Walks from every bug until it meets one with an issue, a passed one or the end.
REDIRECT_OLD_BUGS_SQL = f"""
WITH RECURSIVE {SOURCE_IDS_CTE},
own AS (SELECT source_id, min(issue_number) AS n FROM src WHERE source_id IS NOT NULL GROUP BY source_id),
link AS (SELECT dupe, min(dupe_of) AS nxt FROM duplicates GROUP BY dupe HAVING count(DISTINCT dupe_of) = 1),
walk(bug_id, cur, hops, path) AS (
  SELECT DISTINCT bug_id, bug_id, 0, [bug_id] FROM bugs
  UNION ALL
  SELECT w.bug_id, l.nxt, w.hops + 1, list_append(w.path, l.nxt)
  FROM walk w JOIN link l ON l.dupe = w.cur
  WHERE CAST(w.cur AS VARCHAR) NOT IN (SELECT source_id FROM own) AND NOT list_contains(w.path, l.nxt))
SELECT b.bug_id, f.n AS issue_number, CAST(f.hops AS INTEGER) AS hops
FROM (SELECT DISTINCT bug_id FROM bugs) b
LEFT JOIN (SELECT w.bug_id, o.n, w.hops FROM walk w JOIN own o ON o.source_id = CAST(w.cur AS VARCHAR)) f
  ON f.bug_id = b.bug_id"""
