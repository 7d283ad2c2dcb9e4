"""Per-bug operators of the table profile: selection, state, people, components, duplicates,
labels, times and import order.

Inputs are the bug, profile, component and duplicate DataFrames. Dimension lookups are left
joins on deduplicated keys; Spark broadcasts a side only when its measured size allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bugferry.functions import people, rows, time
from bugferry.options import CLOSED_STATUS, DEFAULT, STATUS_MAP, Options


def select_bugs(bugs: DataFrame, min_bug_id: int = DEFAULT.min_bug_id) -> DataFrame:
    """The bugs the migration takes: bug_id >= min_bug_id (pushed into the scan)."""
    return bugs.filter(F.col("bug_id") >= F.lit(min_bug_id))


def closed_flag(status):
    return F.coalesce(status == F.lit(CLOSED_STATUS), F.lit(False))


def xml_state(status):
    expr = F.lit(None).cast("string")
    for value, state in STATUS_MAP.items():
        expr = F.when(status == F.lit(value), F.lit(state)).otherwise(expr)
    return expr


def derive_state(bugs: DataFrame) -> DataFrame:
    """Destination state in both profiles: the table profile's closed flag and the XML state."""
    return bugs.select(
        "bug_id",
        closed_flag(F.col("bug_status")).alias("closed"),
        xml_state(F.col("bug_status")).alias("xml_state"),
    )


def people_display(profiles: DataFrame) -> DataFrame:
    """One row per distinct userid with its table-profile display string."""
    return profiles.dropDuplicates(["userid"]).select(
        "userid", people.db_display(F.col("realname"), F.col("login_name")).alias("display")
    )


def format_people(profiles: DataFrame) -> DataFrame:
    return people_display(profiles)


def resolve_people(
    bugs: DataFrame, profiles: DataFrame, options: Options = DEFAULT
) -> DataFrame:
    """Reporter and assignee display strings, and whether each non-null id was found."""
    disp = people_display(profiles)
    rep = disp.select(F.col("userid").alias("_r"), F.col("display").alias("reporter"))
    asg = disp.select(F.col("userid").alias("_a"), F.col("display").alias("assignee"))
    b = select_bugs(bugs, options.min_bug_id).select("bug_id", "reporter", "assigned_to")
    # A few shared accounts report or own many bugs, and many bugs have no assignee: hot and
    # null keys are spread by bug_id instead of meeting in one task.
    j = b.withColumnRenamed("reporter", "reporter_id").join(rep, F.col("reporter_id") == F.col("_r"), "left")
    j = j.join(asg, F.col("assigned_to") == F.col("_a"), "left")
    return j.select(
        "bug_id",
        "reporter",
        "assignee",
        F.col("_r").isNotNull().alias("reporter_found"),
        F.when(F.col("assigned_to").isNotNull(), F.col("_a").isNotNull()).alias("assignee_found"),
    )


def component_names(components: DataFrame) -> DataFrame:
    return components.dropDuplicates(["id"]).select(
        F.col("id").alias("_cid"), F.col("name").alias("component")
    )


def resolve_components(
    bugs: DataFrame, components: DataFrame, options: Options = DEFAULT
) -> DataFrame:
    """Each bug's component name, unchanged; null when the id matches nothing."""
    b = select_bugs(bugs, options.min_bug_id).select("bug_id", "component_id")
    return b.join(component_names(components), F.col("component_id") == F.col("_cid"), "left").select(
        "bug_id", "component"
    )


def dupe_ids(duplicates: DataFrame) -> DataFrame:
    """Distinct bugs recorded as the duplicate end of an edge."""
    return duplicates.select(F.col("dupe").alias("_dupe")).distinct()


def flag_duplicates(
    bugs: DataFrame, duplicates: DataFrame, options: Options = DEFAULT
) -> DataFrame:
    """is_duplicate: the bug is some edge's dupe (one hop; the target need not exist)."""
    b = select_bugs(bugs, options.min_bug_id).select("bug_id")
    return b.join(dupe_ids(duplicates), F.col("bug_id") == F.col("_dupe"), "left").select(
        "bug_id", F.col("_dupe").isNotNull().alias("is_duplicate")
    )


def duplicate_lists(duplicates: DataFrame) -> DataFrame:
    """Per target, the ascending distinct ids of its direct duplicates (pre-aggregated)."""
    return (
        duplicates.select("dupe_of", "dupe")
        .distinct()
        .groupBy("dupe_of")
        .agg(F.sort_array(F.collect_list("dupe")).alias("_dupes"))
    )


def group_duplicates(
    bugs: DataFrame, duplicates: DataFrame, options: Options = DEFAULT
) -> DataFrame:
    """For each bug, the bugs recorded as its direct duplicates, ascending; [] if none."""
    b = select_bugs(bugs, options.min_bug_id).select("bug_id")
    return b.join(duplicate_lists(duplicates), F.col("bug_id") == F.col("dupe_of"), "left").select(
        "bug_id", F.coalesce(F.col("_dupes"), F.array().cast("array<bigint>")).alias("duplicates")
    )


def derive_labels(
    bugs: DataFrame, components: DataFrame, duplicates: DataFrame, options: Options = DEFAULT
) -> DataFrame:
    """Labels: severity, priority, lower-cased resolution, component, then 'duplicate' when the
    bug is a recorded duplicate; null and '' skipped; repeats dropped keeping the first."""
    b = select_bugs(bugs, options.min_bug_id).select(
        "bug_id", "bug_severity", "priority", "resolution", "component_id"
    )
    j = b.join(component_names(components), F.col("component_id") == F.col("_cid"), "left").join(
        dupe_ids(duplicates), F.col("bug_id") == F.col("_dupe"), "left"
    )
    return j.select("bug_id", label_array().alias("labels"))


def label_array():
    parts = F.array(
        F.col("bug_severity"),
        F.col("priority"),
        F.lower(F.col("resolution")),
        F.col("component"),
        F.when(F.col("_dupe").isNotNull(), F.lit("duplicate")),
    )
    return F.array_distinct(F.filter(parts, lambda x: x.isNotNull() & (x != "")))


def format_timestamps(bugs: DataFrame, options: Options = DEFAULT) -> DataFrame:
    """Body text of the source times, and creation time as ISO 8601 with the source zone."""
    b = select_bugs(bugs, options.min_bug_id)
    return b.select(
        "bug_id",
        time.as_text(F.col("creation_ts")).alias("creation_text"),
        time.as_text(F.col("delta_ts")).alias("delta_text"),
        time.iso_with_zone(F.col("creation_ts"), options.source_tz).alias("created_at"),
    )


def order_for_import(bugs: DataFrame, options: Options = DEFAULT) -> DataFrame:
    """seq: dense 1-based rank by ascending bug_id over the selected bugs."""
    b = select_bugs(bugs, options.min_bug_id).select("bug_id").dropDuplicates(["bug_id"])
    return rows.number_rows(b, ["bug_id"], rows.id_block(F.col("bug_id"), 16), "seq")


# ---- reference SQL (DuckDB) over the same tables, used to test the operators above ----------

PEOPLE_DISPLAY_CTE = r"""p AS (
  SELECT userid, coalesce(realname, '') || ' \<<' || login_name || '>\>' AS display FROM profiles
)"""

SELECT_BUGS_SQL = "SELECT bug_id, short_desc, bug_status FROM bugs WHERE bug_id >= 2"

DERIVE_STATE_SQL = """
SELECT bug_id,
       coalesce(bug_status = 'RESOLVED', false) AS closed,
       CASE WHEN bug_status IN ('CONFIRMED', 'IN_PROGRESS') THEN 'open'
            WHEN bug_status = 'RESOLVED' THEN 'closed' END AS xml_state
FROM bugs"""

FORMAT_PEOPLE_SQL = f"WITH {PEOPLE_DISPLAY_CTE} SELECT userid, display FROM p"

RESOLVE_PEOPLE_SQL = f"""
WITH {PEOPLE_DISPLAY_CTE}
SELECT b.bug_id, r.display AS reporter, a.display AS assignee,
       r.userid IS NOT NULL AS reporter_found,
       CASE WHEN b.assigned_to IS NOT NULL THEN a.userid IS NOT NULL END AS assignee_found
FROM bugs b LEFT JOIN p r ON r.userid = b.reporter LEFT JOIN p a ON a.userid = b.assigned_to
WHERE b.bug_id >= 2"""

RESOLVE_COMPONENTS_SQL = """
SELECT b.bug_id, c.name AS component
FROM bugs b LEFT JOIN components c ON c.id = b.component_id WHERE b.bug_id >= 2"""

FLAG_DUPLICATES_SQL = """
SELECT b.bug_id, EXISTS (SELECT 1 FROM duplicates d WHERE d.dupe = b.bug_id) AS is_duplicate
FROM bugs b WHERE b.bug_id >= 2"""

GROUP_DUPLICATES_SQL = """
SELECT b.bug_id, coalesce(g.dupes, []::BIGINT[]) AS duplicates
FROM bugs b LEFT JOIN (
  SELECT dupe_of, list_sort(list_distinct(list(dupe))) AS dupes FROM duplicates GROUP BY dupe_of
) g ON g.dupe_of = b.bug_id
WHERE b.bug_id >= 2"""

DERIVE_LABELS_SQL = """
WITH l AS (
  SELECT b.bug_id,
         list_filter([b.bug_severity, b.priority, lower(b.resolution), c.name,
                      CASE WHEN EXISTS (SELECT 1 FROM duplicates d WHERE d.dupe = b.bug_id)
                           THEN 'duplicate' END],
                     lambda x: x IS NOT NULL AND x <> '') AS l
  FROM bugs b LEFT JOIN components c ON c.id = b.component_id
  WHERE b.bug_id >= 2
)
SELECT bug_id, list_filter(l, lambda x, i: list_position(l, x) = i) AS labels FROM l"""

FORMAT_TIMESTAMPS_SQL = """
SELECT bug_id,
       strftime(creation_ts, '%Y-%m-%d %H:%M:%S') AS creation_text,
       strftime(delta_ts, '%Y-%m-%d %H:%M:%S') AS delta_text,
       strftime(creation_ts, '%Y-%m-%dT%H:%M:%S') || '+00:00' AS created_at
FROM bugs WHERE bug_id >= 2"""

ORDER_FOR_IMPORT_SQL = "SELECT bug_id, row_number() OVER (ORDER BY bug_id) AS seq FROM bugs WHERE bug_id >= 2"
