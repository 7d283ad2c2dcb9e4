"""Commit messages and the bug ids they mention.

A mention is '#' followed by a maximal run of ASCII digits, compared as text: '#012' and
'#123' do not mention 12. Tokens are extracted once per distinct commit and joined to the
source ids by equality, so the search is a hash join, not a substring scan per issue. A
hot token (such as '#4') is a skewed join key, which adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bugferry.functions import text, time
from bugferry.operators.boards import join_cards_to_issues
from bugferry.operators.snapshot import source_id_of, source_ids, current_issues
from bugferry.options import DEFAULT


def commit_tokens(commits: DataFrame) -> DataFrame:
    """Distinct (sha, token) with the commit time: every #digits token of each commit."""
    # Only the tokens are shuffled to drop repeated listings, not the messages.
    c = commits.select("sha", "committed_at", F.array_distinct(text.hash_tokens(F.col("message"))).alias("_t"))
    return c.dropDuplicates(["sha"]).select("sha", "committed_at", F.explode("_t").alias("token"))


def migrated_source_ids(issues: DataFrame) -> DataFrame:
    """Distinct non-null source ids carried by current issues."""
    return (
        source_ids(current_issues(issues))
        .filter(F.col("source_id").isNotNull())
        .select("source_id")
        .distinct()
    )


def match_commit_mentions(issues: DataFrame, commits: DataFrame) -> DataFrame:
    """(source_id, sha) for every commit mentioning a migrated issue's source id."""
    ids = migrated_source_ids(issues)
    tok = commit_tokens(commits).select("sha", "token")
    return (
        tok.join(ids, F.col("token") == F.col("source_id"), "inner")
        .select("source_id", "sha")
        .distinct()
    )


def find_fix_commits(
    issues: DataFrame,
    board_columns: DataFrame,
    cards: DataFrame,
    commits: DataFrame,
    project: str = DEFAULT.project,
    column: str = DEFAULT.column,
) -> DataFrame:
    """(issue_number, source_id, sha): issues on the chosen column mentioned by a commit."""
    board = board_issue_ids(issues, board_columns, cards, project, column)
    tok = commit_tokens(commits).select("sha", "token")
    return mentions_of(board, tok)


def board_issue_ids(
    issues: DataFrame,
    board_columns: DataFrame,
    cards: DataFrame,
    project: str = DEFAULT.project,
    column: str = DEFAULT.column,
) -> DataFrame:
    """Distinct (issue_number, source_id) of the issues behind the chosen column's cards."""
    j = join_cards_to_issues(cards, board_columns, issues, project, column)
    sid, _ = source_id_of(F.col("body"))
    return (
        j.select("issue_number", sid.alias("source_id"))
        .filter(F.col("source_id").isNotNull())
        .distinct()
    )


def mentions_of(board: DataFrame, tokens: DataFrame) -> DataFrame:
    return (
        tokens.join(board, F.col("token") == F.col("source_id"), "inner")
        .select("issue_number", "source_id", "sha")
        .distinct()
    )


def fixed_but_open_issues(issues: DataFrame, commits: DataFrame) -> DataFrame:
    """Open issues whose source id some commit mentions, with the commit count and latest time.

    Tokens are distinct per commit and commits distinct by sha, so a plain count is exact.
    """
    cur = source_ids(current_issues(issues)).filter(
        (F.col("state") == "open") & F.col("source_id").isNotNull()
    )
    ids = cur.select(F.col("source_id").alias("_sid")).distinct()
    tok = commit_tokens(commits)
    per_id = (
        tok.join(ids, F.col("token") == F.col("_sid"), "left_semi")
        .groupBy(F.col("token").alias("_tok"))
        .agg(F.count(F.lit(1)).alias("commits"), F.max("committed_at").alias("last_committed_at"))
    )
    return cur.join(per_id, F.col("source_id") == F.col("_tok"), "inner").select(
        "issue_id", "issue_number", "source_id", "commits", "last_committed_at"
    )


def approx_distinct_mentions(commits: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Per UTC month: estimated distinct #tokens (theta sketch) and the exact commit count.

    A theta sketch with 2**14 nominal entries is exact below that many distinct tokens and
    has a relative standard error of about 0.8% above it. Sketches merge map-side, so the
    estimate needs no shuffle of distinct tokens; commits are counted on their first token.
    """
    c = commits.select(
        "sha", time.utc_month(F.col("committed_at")).alias("month"), text.hash_tokens(F.col("message")).alias("_t")
    ).dropDuplicates(["sha"])
    per_token = c.select("month", F.posexplode_outer("_t").alias("_pos", "token"))
    first = F.col("_pos").isNull() | (F.col("_pos") == 0)
    return per_token.groupBy("month").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("token", lg_nom_entries)).cast("double").alias("mentions"),
        F.count(F.when(first, F.lit(1))).alias("commits"),
    )


# ---- reference SQL (DuckDB) over the same tables, used to test the operators above ----------


def _sql(body: str) -> str:
    from bugferry.operators.snapshot import SOURCE_IDS_CTE

    return f"""WITH {SOURCE_IDS_CTE}, tok AS (
  SELECT DISTINCT sha, committed_at, unnest(regexp_extract_all(message, '#([0-9]+)', 1)) AS token
  FROM (SELECT * EXCLUDE (rn) FROM (
          SELECT *, row_number() OVER (PARTITION BY sha ORDER BY committed_at) AS rn FROM commits)
        WHERE rn = 1)
){body}"""


MATCH_COMMIT_MENTIONS_SQL = _sql("""
SELECT DISTINCT src.source_id, tok.sha FROM src JOIN tok ON tok.token = src.source_id""")

FIXED_BUT_OPEN_ISSUES_SQL = _sql("""
SELECT src.issue_id, src.issue_number, src.source_id, count(DISTINCT tok.sha) AS commits,
       max(tok.committed_at) AS last_committed_at
FROM src JOIN tok ON tok.token = src.source_id
WHERE src.state = 'open'
GROUP BY ALL""")


def _board_sql() -> str:
    from bugferry.operators.boards import PROJECT_CTE

    return _sql(", " + PROJECT_CTE + """, cc AS (
  SELECT DISTINCT regexp_extract(content_url, '[^/]*$') AS card_number
  FROM cards WHERE content_url IS NOT NULL AND column_id IN (SELECT column_id FROM col)
)
SELECT DISTINCT src.issue_number, src.source_id, tok.sha
FROM cc JOIN src ON CAST(src.issue_number AS VARCHAR) = cc.card_number
JOIN tok ON tok.token = src.source_id""")


FIND_FIX_COMMITS_SQL = _board_sql()
