"""Markdown issue bodies of the table profile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bugferry.functions import text, time
from bugferry.operators.bugs import duplicate_lists, people_display, select_bugs
from bugferry.options import DEFAULT, Options


def bug_link(bug_id: Column, options: Options) -> Column:
    return F.concat(F.lit(options.tracker_url + "show_bug.cgi?id="), bug_id.cast("string"))


def issue_body(options: Options) -> Column:
    """Body from bug columns plus reporter, assignee (null when not found) and _dupes."""
    dup_lines = F.array_join(
        F.transform(
            F.coalesce(F.col("_dupes"), F.array().cast("array<bigint>")),
            lambda d: F.concat(
                F.lit("Duplicate: ["), d.cast("string"), F.lit("]("), bug_link(d, options), F.lit(")\n")
            ),
        ),
        "",
    )
    return F.concat(
        F.lit("(Original Bugzilla Bug ID: ["),
        F.col("bug_id").cast("string"),
        F.lit("]("),
        bug_link(F.col("bug_id"), options),
        F.lit("))\n\nDate: "),
        text.nz(time.as_text(F.col("creation_ts"))),
        F.lit("\nFrom: "),
        F.col("reporter_display"),
        F.lit("\n"),
        F.when(
            F.col("assignee_display").isNotNull(),
            F.concat(F.lit("To: "), F.col("assignee_display"), F.lit("\n")),
        ).otherwise(F.lit("")),
        F.lit("Version: "),
        text.nz(F.col("version")),
        F.lit("\n"),
        dup_lines,
        F.lit("Last updated: "),
        text.nz(time.as_text(F.col("delta_ts"))),
        F.lit("\n\n---\n" + options.footer + "\n"),
    )


def bugs_with_people(
    bugs: DataFrame, profiles: DataFrame, duplicates: DataFrame, options: Options
) -> DataFrame:
    """Selected bugs with reporter / assignee displays (left joins) and duplicate lists."""
    disp = people_display(profiles)
    rep = disp.select(F.col("userid").alias("_r"), F.col("display").alias("reporter_display"))
    asg = disp.select(F.col("userid").alias("_a"), F.col("display").alias("assignee_display"))
    # A few shared accounts report or own many bugs, and many bugs have no assignee: hot and
    # null keys are spread by bug_id instead of meeting in one task.
    b = select_bugs(bugs, options.min_bug_id).join(rep, F.col("reporter") == F.col("_r"), "left")
    b = b.join(asg, F.col("assigned_to") == F.col("_a"), "left")
    return b.join(duplicate_lists(duplicates), F.col("bug_id") == F.col("dupe_of"), "left")


def render_issue_bodies(
    bugs: DataFrame, profiles: DataFrame, duplicates: DataFrame, options: Options = DEFAULT
) -> DataFrame:
    """The table profile's issue body of each bug whose reporter is found."""
    b = bugs_with_people(bugs, profiles, duplicates, options).filter(F.col("_r").isNotNull())
    return b.select("bug_id", issue_body(options).alias("body"))


# Reference SQL (DuckDB) for the issue bodies, with the default options.
RENDER_ISSUE_BODIES_SQL = r"""
WITH p AS (
  SELECT userid, coalesce(realname, '') || ' \<<' || login_name || '>\>' AS display FROM profiles
), d AS (
  SELECT dupe_of,
         string_agg('Duplicate: [' || dupe || '](https://tracker.example.invalid/show_bug.cgi?id='
                    || dupe || ')' || chr(10), '' ORDER BY dupe) AS lines
  FROM (SELECT DISTINCT dupe_of, dupe FROM duplicates) GROUP BY dupe_of
)
SELECT b.bug_id,
  '(Original Bugzilla Bug ID: [' || b.bug_id || '](https://tracker.example.invalid/show_bug.cgi?id='
  || b.bug_id || '))' || chr(10) || chr(10)
  || 'Date: ' || coalesce(strftime(b.creation_ts, '%Y-%m-%d %H:%M:%S'), '') || chr(10)
  || 'From: ' || r.display || chr(10)
  || CASE WHEN a.userid IS NOT NULL THEN 'To: ' || a.display || chr(10) ELSE '' END
  || 'Version: ' || coalesce(b.version, '') || chr(10)
  || coalesce(d.lines, '')
  || 'Last updated: ' || coalesce(strftime(b.delta_ts, '%Y-%m-%d %H:%M:%S'), '') || chr(10)
  || chr(10) || '---' || chr(10) || 'Migrated from the old tracker.' || chr(10) AS body
FROM bugs b JOIN p r ON r.userid = b.reporter
LEFT JOIN p a ON a.userid = b.assigned_to
LEFT JOIN d ON d.dupe_of = b.bug_id
WHERE b.bug_id >= 2"""
