"""XML-profile operators over export records (one row per ``<bug>``, nested lists kept).

Everything per record is a higher-order expression over that row's arrays (``transform``,
``filter``, ``exists``), so comments and attachments are rendered and checked without
exploding and regrouping them. Only numbering, counting and the value-map lookups shuffle.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from bugferry.functions import people, rows, text
from bugferry.operators.bugs import xml_state
from bugferry.options import DEFAULT, PRIORITY_MAP, RESOLUTION_MAP, SEVERITY_MAP, STATUS_MAP
from bugferry.sources.scans import xml_records

KEY = ["export_file", "record_pos"]

# Fields the conversion ignores on purpose, per level.
IGNORED_BUG = ["op_sys", "product", "rep_platform", "target_milestone", "classification", "everconfirmed", "token"]
IGNORED_COMMENT = ["_isprivate"]
IGNORED_ATTACHMENT = ["_isprivate", "isobsolete", "ispatch", "date"]

# Fields the conversion reads, per level.
CONVERTED_BUG = [
    "bug_id", "short_desc", "creation_ts", "delta_ts", "version", "reporter", "assigned_to",
    "component", "bug_status", "priority", "bug_severity", "resolution", "cc", "dup_id",
    "dependson", "blocked", "see_also", "long_desc", "attachment",
]
CONVERTED_COMMENT = ["commentid", "attachid", "who", "bug_when", "thetext"]
CONVERTED_ATTACHMENT = ["attachid", "desc", "filename", "type", "size"]

# Fields a record needs, in the order a rejection names them.
REQUIRED = [
    "bug_id", "short_desc", "creation_ts", "delta_ts", "version", "reporter", "assigned_to",
    "component", "bug_status", "priority", "bug_severity", "long_desc",
]

KEPT_COLUMNS = [
    "export_file", "record_pos", "bug_id", "short_desc", "component", "version", "bug_status",
    "resolution", "priority", "bug_severity", "creation_ts", "delta_ts", "reporter",
    "assigned_to", "cc", "dup_id", "dependson", "blocked", "see_also", "long_desc",
    "attachment", "cf_browser", "keywords",
]


def _empty_strings() -> Column:
    return F.array().cast("array<string>")


# ---- structure ---------------------------------------------------------------------------


def drop_ignored_fields(xml: DataFrame) -> DataFrame:
    """Each record without the fields the conversion deliberately ignores."""
    r = xml_records(xml)
    r = r.withColumn(
        "long_desc", F.transform("long_desc", lambda c: c.dropFields(*IGNORED_COMMENT))
    ).withColumn("attachment", F.transform("attachment", lambda a: a.dropFields(*IGNORED_ATTACHMENT)))
    unknown = [c for c in r.columns if c not in KEPT_COLUMNS and c not in IGNORED_BUG]
    return r.select(*[c for c in KEPT_COLUMNS if c in r.columns], *unknown)


def missing_fields() -> Column:
    """Names of the required fields a record lacks, in the required order."""
    checks = []
    for name in REQUIRED:
        col = F.col(name)
        if name == "bug_id":
            miss = col.isNull() | ~text.is_digits(text.strip_ws(col), None)
        elif name in ("reporter", "assigned_to"):
            miss = col.isNull() | col["_VALUE"].isNull()
        elif name == "long_desc":
            miss = col.isNull() | (F.size(col) == 0)
        else:
            miss = col.isNull()
        checks.append(F.when(miss, F.lit(name)))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def validate_required_fields(xml: DataFrame) -> DataFrame:
    """Records lacking a needed field, with the missing field names."""
    r = xml_records(xml).select(*KEY, "bug_id", missing_fields().alias("missing"))
    return r.filter(F.size("missing") > 0)


def match_xml_attachments(xml: DataFrame) -> DataFrame:
    """Attachments of a record that no comment of the same record names."""
    r = xml_records(xml).select(*KEY, "bug_id", "long_desc", F.posexplode("attachment").alias("pos", "a"))
    named = F.coalesce(
        F.exists(F.coalesce(F.col("long_desc"), F.array()), lambda c: c["attachid"] == F.col("a.attachid")),
        F.lit(False),
    )
    orphan = F.col("a.attachid").isNull() | ~named
    return r.filter(orphan).select(
        *KEY,
        F.col("pos").cast("int").alias("pos"),
        "bug_id",
        F.col("a.attachid").alias("attachid"),
        F.col("a.filename").alias("filename"),
    )


# ---- value maps --------------------------------------------------------------------------


def list_map(mapping: Mapping[str, list[str]]) -> Column:
    parts = []
    for key, labels in mapping.items():
        parts += [F.lit(key), F.array(*[F.lit(x) for x in labels]).cast("array<string>")]
    return F.create_map(*parts)


def mapped_list(mapping: Mapping[str, list[str]], value: Column) -> Column:
    """The labels ``value`` maps to; [] when unmapped or null."""
    return F.coalesce(F.try_element_at(list_map(mapping), value), _empty_strings())


def component_names(components: DataFrame) -> DataFrame:
    return components.select(F.col("name").alias("_cname")).distinct()


def with_maps(xml: DataFrame, components: DataFrame) -> DataFrame:
    """Records with the five map results: four label lists and the state."""
    r = xml_records(xml).join(component_names(components), F.col("component") == F.col("_cname"), "left")
    resolution = F.when(
        F.col("resolution").isNotNull() & (F.col("resolution") != ""),
        mapped_list(RESOLUTION_MAP, F.col("resolution")),
    ).otherwise(_empty_strings())
    return (
        r.withColumn("priority_labels", mapped_list(PRIORITY_MAP, F.col("priority")))
        .withColumn("severity_labels", mapped_list(SEVERITY_MAP, F.col("bug_severity")))
        .withColumn("resolution_labels", resolution)
        .withColumn(
            "component_labels",
            F.when(F.col("_cname").isNotNull(), F.array(F.col("component"))).otherwise(_empty_strings()),
        )
        .withColumn("state", xml_state(F.col("bug_status")))
        .drop("_cname")
    )


def map_values(xml: DataFrame, components: DataFrame) -> DataFrame:
    return with_maps(xml, components).select(
        *KEY, "priority_labels", "severity_labels", "resolution_labels", "component_labels", "state"
    )


def labels_expr() -> Column:
    return F.concat("component_labels", "priority_labels", "severity_labels", "resolution_labels")


def map_labels(xml: DataFrame, components: DataFrame) -> DataFrame:
    """Labels in field order: component, priority, severity, resolution; repeats kept."""
    return with_maps(xml, components).select(*KEY, labels_expr().alias("labels"))


def unmapped_values_report(xml: DataFrame, components: DataFrame) -> DataFrame:
    """Each (map, value) no default map covers, with the number of records holding it."""
    r = xml_records(xml)
    values = r.select(
        F.explode(
            F.array(
                F.struct(F.lit("priority").alias("map"), F.col("priority").alias("value")),
                F.struct(F.lit("severity").alias("map"), F.col("bug_severity").alias("value")),
                F.struct(
                    F.lit("resolution").alias("map"),
                    F.when(F.col("resolution") != "", F.col("resolution")).alias("value"),
                ),
                F.struct(F.lit("component").alias("map"), F.col("component").alias("value")),
                F.struct(F.lit("status").alias("map"), F.col("bug_status").alias("value")),
            )
        ).alias("v")
    ).select("v.map", "v.value")
    values = values.filter(F.col("value").isNotNull())
    counted = values.groupBy("map", "value").agg(F.count(F.lit(1)).alias("n"))
    fixed = [
        ("priority", PRIORITY_MAP), ("severity", SEVERITY_MAP), ("resolution", RESOLUTION_MAP),
        ("status", STATUS_MAP),
    ]
    covered = None
    for name, mapping in fixed:
        for key in mapping:
            cond = (F.col("map") == name) & (F.col("value") == key)
            covered = cond if covered is None else covered | cond
    out = counted.filter(~covered)
    comps = component_names(components)
    return out.join(
        comps, (F.col("map") == "component") & (F.col("value") == F.col("_cname")), "left_anti"
    ).select("map", "value", "n")


# ---- people and relations ----------------------------------------------------------------


def identities(login_map: Mapping[str, str]) -> dict[str, Column]:
    lm = login_map
    return {
        "reporter": people.xml_struct_person(F.col("reporter"), lm),
        "assignee": people.xml_struct_person(F.col("assigned_to"), lm),
        "ccs": F.transform(F.col("cc"), lambda a: people.xml_person(a, None, lm)),
        "authors": F.transform(F.col("long_desc"), lambda c: people.xml_struct_person(c["who"], lm)),
    }


def assignees_expr(assignee: Column) -> Column:
    return F.when(
        F.coalesce(assignee.startswith("@"), F.lit(False)), F.array(F.substring(assignee, 2, 2147483647))
    ).otherwise(_empty_strings())


def map_identities(xml: DataFrame, login_map: Mapping[str, str] = DEFAULT.login_map) -> DataFrame:
    ids = identities(login_map)
    r = xml_records(xml).select(*KEY, *[v.alias(k) for k, v in ids.items()])
    return r.withColumn("assignees", assignees_expr(F.col("assignee")))


def _hash_list(col: Column, mark: str) -> Column:
    joined = F.array_join(F.transform(col, lambda x: F.concat(F.lit("#" + mark), x, F.lit(mark))), ", ")
    return F.when(F.coalesce(F.size(col), F.lit(0)) > 0, joined)


def relations(mark: str = "") -> dict[str, Column]:
    see = F.array_join(F.col("see_also"), ", ")
    return {
        "duplicates": _hash_list(F.col("dup_id"), mark),
        "depends_on": _hash_list(F.col("dependson"), mark),
        "blocks": _hash_list(F.col("blocked"), mark),
        "see_also": F.when(F.coalesce(F.size("see_also"), F.lit(0)) > 0, see),
    }


def render_relations(xml: DataFrame) -> DataFrame:
    return xml_records(xml).select(*KEY, *[v.alias(k) for k, v in relations().items()])


# ---- comments and bodies -----------------------------------------------------------------


def rewrite_bug_references(xml: DataFrame) -> DataFrame:
    """Each comment's text with 'bug N' written as 'bug #N'."""
    r = xml_records(xml).select(*KEY, F.posexplode("long_desc").alias("pos", "c"))
    return r.select(
        *KEY, F.col("pos").cast("int").alias("pos"), text.rewrite_bug_refs(text.nz(F.col("c.thetext"))).alias("text")
    )


def _attachment_summary(a: Column) -> Column:
    return F.concat(
        F.lit("> Attached file: "),
        text.nz(a["filename"]),
        F.lit(" ("),
        text.nz(a["type"]),
        F.lit(", "),
        text.nz(a["size"]),
        F.lit(" bytes)\n> Description:   "),
        text.nz(a["desc"]),
    )


def comment_entries(login_map: Mapping[str, str], mark: str = "") -> Column:
    """Per comment of a record: struct(pos, published, body), in list order."""

    def entry(c: Column, i: Column) -> Column:
        att = F.filter(
            F.coalesce(F.col("attachment"), F.array()),
            lambda a: (a["attachid"] == c["attachid"]) & text.not_one_text(a["_isprivate"]),
        )
        first = F.try_element_at(att, F.lit(1))

        def rw(piece: Column) -> Column:
            return text.rewrite_bug_refs(piece, mark)

        author = text.nz(people.xml_struct_person(c["who"], login_map))
        body = F.concat(
            F.lit("## Bugzilla Comment ID: "),
            rw(text.nz(c["commentid"])),
            F.lit("\nDate: "),
            rw(text.nz(c["bug_when"])),
            F.lit("\nFrom: "),
            rw(author),
            F.lit("\n\n"),
            rw(text.nz(c["thetext"])),
            F.lit("\n\n"),
            F.when(first.isNotNull(), F.concat(rw(_attachment_summary(first)), F.lit("\n\n"))).otherwise(
                F.lit("")
            ),
        )
        return F.struct(
            i.cast("int").alias("pos"),
            text.not_one_text(c["_isprivate"]).alias("published"),
            body.alias("body"),
        )

    return F.transform(F.coalesce(F.col("long_desc"), F.array()), entry)


def render_xml_comments(xml: DataFrame, login_map: Mapping[str, str] = DEFAULT.login_map) -> DataFrame:
    r = xml_records(xml).select(*KEY, F.explode(comment_entries(login_map)).alias("e"))
    return r.filter("e.published").select(*KEY, "e.pos", "e.body")


def numeric_text_id() -> Column:
    trimmed = text.strip_ws(F.col("bug_id"))
    return F.when(text.is_digits(trimmed, None), text.decimal_text(trimmed))


def body_expr(login_map: Mapping[str, str], mark: str = "") -> Column:
    """The XML profile's issue body of a record (null when its id is not numeric). ``mark`` is put
    on both sides of every bug id that the conversion writes after a '#'."""
    ids = identities(login_map)
    rel = relations(mark)
    published = F.filter(comment_entries(login_map, mark), lambda e: e["published"])
    comments = F.array_join(F.transform(published, lambda e: e["body"]), "\n")
    ccs = F.when(
        F.coalesce(F.size("cc"), F.lit(0)) > 0,
        F.concat(F.lit("CC:   "), F.array_join(ids["ccs"], ", "), F.lit("\n")),
    ).otherwise(F.lit(""))

    def line(label: str, value: Column) -> Column:
        return F.when(value.isNotNull(), F.concat(F.lit(label), value, F.lit("\n"))).otherwise(F.lit(""))

    body = F.concat(
        F.lit("\n# Bugzilla Bug ID: "),
        numeric_text_id(),
        F.lit("\nDate: "),
        text.nz(F.col("creation_ts")),
        F.lit("\nFrom: "),
        text.nz(ids["reporter"]),
        F.lit("\nTo:   "),
        text.nz(ids["assignee"]),
        F.lit("\nVersion: "),
        text.nz(F.col("version")),
        F.lit("\n"),
        ccs,
        F.lit("\n"),
        line("Duplicates:   ", rel["duplicates"]),
        line("Depends on:   ", rel["depends_on"]),
        line("Blocker for:  ", rel["blocks"]),
        line("See also:     ", rel["see_also"]),
        F.lit("Last updated: "),
        text.nz(F.col("delta_ts")),
        F.lit("\n\n\n"),
        comments,
    )
    return F.when(numeric_text_id().isNotNull(), body)


def render_xml_bodies(xml: DataFrame, login_map: Mapping[str, str] = DEFAULT.login_map) -> DataFrame:
    r = xml_records(xml).filter(numeric_text_id().isNotNull())
    return r.select(*KEY, body_expr(login_map).alias("body"))


# ---- numbering and id checks -------------------------------------------------------------


def number_records(xml: DataFrame) -> DataFrame:
    """Records with ``number``: their 1-based place in document order (export_file bytes, then
    record_pos), ranked in blocks of a file's records plus the record count of earlier blocks.
    Select the columns needed first: the rows are shuffled."""
    block = F.struct("export_file", rows.id_block(F.col("record_pos")))
    return rows.number_rows(xml_records(xml), KEY, block, "number")


def assign_issue_numbers(xml: DataFrame) -> DataFrame:
    """number, source_id and how many records share the source id."""
    numbered = number_records(xml_records(xml).select(*KEY, "bug_id"))
    repeats = numbered.groupBy(F.col("bug_id").alias("_sid")).agg(F.count(F.lit(1)).alias("repeats"))
    return numbered.join(repeats, F.col("bug_id").eqNullSafe(F.col("_sid")), "left").select(
        *KEY, "number", F.col("bug_id").alias("source_id"), "repeats"
    )


def saved_issue_numbers(spark: SparkSession, xml: DataFrame, path: str) -> DataFrame:
    """The number assignment kept at ``path``: made and written on first use, then read back,
    so later runs and retries see the same numbers."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.parquet(path)
    except AnalysisException:
        assign_issue_numbers(xml).write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)


def first_id_gap(xml: DataFrame) -> DataFrame:
    """The smallest id in 1..N (N = record count) that no record has; 0 when none is missing.

    The smallest missing positive integer is 1 or some present id plus one, so only those
    candidates are checked: no range of N integers is materialised.
    """
    r = xml_records(xml)
    n = r.agg(F.count(F.lit(1))).scalar()
    number = text.whole_number(text.strip_ws(F.col("bug_id")))
    # Ids above N fill no gap, and the greatest of them has no successor.
    ids = r.select(number.alias("_id")).filter(F.col("_id") <= n).distinct()
    cands = ids.select((F.col("_id") + 1).alias("c")).unionByName(
        r.sparkSession.range(1, 2).select(F.col("id").alias("c"))
    ).distinct()
    free = cands.join(ids, F.col("c") == F.col("_id"), "left_anti").filter(F.col("c") <= n)
    return free.agg(F.min("c").alias("g")).select(
        n.cast("bigint").alias("n"), F.coalesce(F.col("g"), F.lit(0)).cast("bigint").alias("first_gap")
    )


def distinct_field_values(xml: DataFrame, field: str = "component") -> DataFrame:
    """Sorted distinct non-null values of one top-level field, with record counts."""
    r = xml_records(xml)
    return (
        r.filter(F.col(field).isNotNull())
        .groupBy(F.col(field).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("value")
    )


# ---- unconverted fields ------------------------------------------------------------------


def _leaves(prefix: str, dtype, value: Column) -> list[tuple[str, Column]]:
    if isinstance(dtype, StructType):
        out = []
        for f in dtype.fields:
            out += _leaves(f"{prefix}.{f.name}", f.dataType, value[f.name])
        return out
    return [(prefix, value.cast("string"))]


def unconverted_fields_report(xml: DataFrame) -> DataFrame:
    """Every non-empty field that is neither converted nor ignored, at bug, comment and
    attachment level, found from the records' schema."""
    r = xml_records(xml)
    schema = r.schema
    skip_bug = set(CONVERTED_BUG) | set(IGNORED_BUG) | set(KEY)
    entries = []
    for f in schema.fields:
        if f.name in skip_bug:
            continue
        if isinstance(f.dataType, ArrayType):
            et = f.dataType.elementType
            entries.append(("array", f.name, f.name, et))
        else:
            for name, col in _leaves(f.name, f.dataType, F.col(f.name)):
                entries.append(("bug", name, col, None))

    parts = []
    bug_leaves = [
        F.struct(F.lit(name).alias("field"), F.lit(None).cast("int").alias("pos"), col.alias("value"))
        for kind, name, col, _ in entries
        if kind == "bug"
    ]
    if bug_leaves:
        parts.append(r.select(*KEY, F.explode(F.array(*bug_leaves)).alias("e")))
    for kind, name, _, et in entries:
        if kind == "array":
            parts.append(
                r.select(*KEY, F.posexplode(name).alias("pos", "v")).select(
                    *KEY,
                    F.struct(F.lit(name).alias("field"), F.col("pos").cast("int").alias("pos"),
                             F.col("v").cast("string").alias("value")).alias("e"),
                )
            )
    for level, converted, ignored in (
        ("long_desc", CONVERTED_COMMENT, IGNORED_COMMENT),
        ("attachment", CONVERTED_ATTACHMENT, IGNORED_ATTACHMENT),
    ):
        if level not in schema.fieldNames():
            continue
        et = schema[level].dataType.elementType
        if not isinstance(et, StructType):
            continue
        extra = [f for f in et.fields if f.name not in converted and f.name not in ignored]
        if not extra:
            continue
        exploded = r.select(*KEY, F.posexplode(level).alias("pos", "x"))
        leaves = []
        for f in extra:
            for name, col in _leaves(f"{level}.{f.name}", f.dataType, F.col("x")[f.name]):
                leaves.append(F.struct(F.lit(name).alias("field"), F.col("pos").cast("int").alias("pos"),
                                       col.alias("value")))
        parts.append(exploded.select(*KEY, F.explode(F.array(*leaves)).alias("e")))
    if not parts:
        return r.select(*KEY, F.lit(None).cast("string").alias("field"), F.lit(None).cast("int").alias("pos"),
                        F.lit(None).cast("int").alias("length"), F.lit(None).cast("string").alias("value")).filter(F.lit(False))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.select(*KEY, "e.field", "e.pos", "e.value").filter(
        F.col("value").isNotNull() & (F.col("value") != "")
    )
    return out.select(*KEY, "field", "pos", F.char_length("value").cast("int").alias("length"), "value")



# ---- reference SQL (DuckDB) over the same tables, used to test the operators above ----------

_TRIM = r"regexp_replace({x}, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')"

DISTINCT_FIELD_VALUES_SQL = """
SELECT component AS value, count(*) AS n FROM xml_bugs WHERE component IS NOT NULL GROUP BY component"""

FIRST_ID_GAP_SQL = f"""
WITH ids AS (
  SELECT DISTINCT CAST(t AS BIGINT) AS id
  FROM (SELECT {_TRIM.format(x="bug_id")} AS t FROM xml_bugs) WHERE regexp_matches(t, '^[0-9]{{1,18}}$')
), n AS (SELECT count(*) AS n FROM xml_bugs)
SELECT n.n, coalesce((SELECT min(k) FROM range(1, n.n + 1) r(k) WHERE k NOT IN (SELECT id FROM ids)), 0) AS first_gap
FROM n"""

RENDER_RELATIONS_SQL = """
SELECT export_file, record_pos,
  CASE WHEN len(dup_id) > 0 THEN array_to_string(list_transform(dup_id, lambda x: '#' || x), ', ') END AS duplicates,
  CASE WHEN len(dependson) > 0 THEN array_to_string(list_transform(dependson, lambda x: '#' || x), ', ') END AS depends_on,
  CASE WHEN len(blocked) > 0 THEN array_to_string(list_transform(blocked, lambda x: '#' || x), ', ') END AS blocks,
  CASE WHEN len(see_also) > 0 THEN array_to_string(see_also, ', ') END AS see_also
FROM xml_bugs"""

REWRITE_BUG_REFERENCES_SQL = r"""
SELECT export_file, record_pos, CAST(pos AS INTEGER) AS pos,
       regexp_replace(coalesce(c.thetext, ''), '([bB][uU][gG])[ \t\n\r\f\v]+([0-9]+)', '\1 #\2', 'g') AS text
FROM (SELECT export_file, record_pos, unnest(range(len(long_desc))) AS pos, unnest(long_desc) AS c
      FROM xml_bugs WHERE len(long_desc) > 0)"""

MATCH_XML_ATTACHMENTS_SQL = """
SELECT export_file, record_pos, CAST(pos AS INTEGER) AS pos, bug_id, a.attachid, a.filename
FROM (SELECT export_file, record_pos, bug_id, long_desc,
             unnest(range(len(attachment))) AS pos, unnest(attachment) AS a
      FROM xml_bugs WHERE len(attachment) > 0)
WHERE a.attachid IS NULL
   OR NOT coalesce(len(list_filter(long_desc, lambda c: c.attachid = a.attachid)) > 0, false)"""

VALIDATE_REQUIRED_FIELDS_SQL = f"""
SELECT * FROM (
  SELECT export_file, record_pos, bug_id, list_filter([
    CASE WHEN bug_id IS NULL OR NOT regexp_matches({_TRIM.format(x="bug_id")}, '^[0-9]+$') THEN 'bug_id' END,
    CASE WHEN short_desc IS NULL THEN 'short_desc' END,
    CASE WHEN creation_ts IS NULL THEN 'creation_ts' END,
    CASE WHEN delta_ts IS NULL THEN 'delta_ts' END,
    CASE WHEN version IS NULL THEN 'version' END,
    CASE WHEN reporter IS NULL OR reporter._VALUE IS NULL THEN 'reporter' END,
    CASE WHEN assigned_to IS NULL OR assigned_to._VALUE IS NULL THEN 'assigned_to' END,
    CASE WHEN component IS NULL THEN 'component' END,
    CASE WHEN bug_status IS NULL THEN 'bug_status' END,
    CASE WHEN priority IS NULL THEN 'priority' END,
    CASE WHEN bug_severity IS NULL THEN 'bug_severity' END,
    CASE WHEN long_desc IS NULL OR len(long_desc) = 0 THEN 'long_desc' END
  ], lambda x: x IS NOT NULL) AS missing
  FROM xml_bugs)
WHERE len(missing) > 0"""

ASSIGN_ISSUE_NUMBERS_SQL = """
SELECT export_file, record_pos, row_number() OVER (ORDER BY export_file, record_pos) AS number,
       bug_id AS source_id, count(*) OVER (PARTITION BY bug_id) AS repeats
FROM xml_bugs"""

LABEL_LISTS_SQL = """
  CASE WHEN component IN (SELECT name FROM components) THEN [component] ELSE []::VARCHAR[] END AS component_labels,
  CASE priority WHEN 'P1' THEN ['low priority'] WHEN 'P2' THEN ['low priority']
                WHEN 'P5' THEN ['high priority'] ELSE []::VARCHAR[] END AS priority_labels,
  CASE bug_severity WHEN 'enhancement' THEN ['enhancement'] WHEN 'trivial' THEN ['minor', 'bug']
       WHEN 'minor' THEN ['minor', 'bug'] WHEN 'normal' THEN ['bug'] WHEN 'major' THEN ['major', 'bug']
       WHEN 'critical' THEN ['major', 'bug'] WHEN 'blocker' THEN ['major', 'bug']
       ELSE []::VARCHAR[] END AS severity_labels,
  CASE resolution WHEN 'INVALID' THEN ['invalid'] WHEN 'DUPLICATE' THEN ['duplicate']
       ELSE []::VARCHAR[] END AS resolution_labels"""

MAP_VALUES_SQL = f"""
SELECT export_file, record_pos, priority_labels, severity_labels, resolution_labels, component_labels,
       CASE WHEN bug_status IN ('CONFIRMED', 'IN_PROGRESS') THEN 'open'
            WHEN bug_status = 'RESOLVED' THEN 'closed' END AS state
FROM (SELECT *, {LABEL_LISTS_SQL} FROM xml_bugs)"""

MAP_LABELS_SQL = f"""
SELECT export_file, record_pos,
       component_labels || priority_labels || severity_labels || resolution_labels AS labels
FROM (SELECT *, {LABEL_LISTS_SQL} FROM xml_bugs)"""

UNMAPPED_VALUES_REPORT_SQL = """
SELECT map, value, count(*) AS n FROM (
  SELECT 'priority' AS map, priority AS value FROM xml_bugs
  WHERE priority NOT IN ('P1', 'P2', 'P3', 'P4', 'P5')
  UNION ALL
  SELECT 'severity', bug_severity FROM xml_bugs
  WHERE bug_severity NOT IN ('enhancement', 'trivial', 'minor', 'normal', 'major', 'critical', 'blocker')
  UNION ALL
  SELECT 'resolution', resolution FROM xml_bugs
  WHERE resolution <> '' AND resolution NOT IN ('FIXED', 'INVALID', 'DUPLICATE')
  UNION ALL
  SELECT 'component', component FROM xml_bugs WHERE component NOT IN (SELECT name FROM components)
  UNION ALL
  SELECT 'status', bug_status FROM xml_bugs WHERE bug_status NOT IN ('CONFIRMED', 'IN_PROGRESS', 'RESOLVED')
) GROUP BY map, value"""


def _person_sql(s: str, empty: str = "NULL") -> str:
    """A person STRUCT<_VALUE, _name> as text under the default (empty) login map."""
    return (
        f"CASE WHEN {s}._VALUE IS NULL THEN {empty} "
        f"WHEN coalesce({s}._name, '') <> '' AND NOT contains({s}._name, '@') "
        f"THEN {s}._name || ' &lt;<' || {s}._VALUE || '>&gt;' ELSE {s}._VALUE END"
    )


def _bug_refs_sql(x: str) -> str:
    """'bug 12' -> 'bug #12' in DuckDB's dialect."""
    return rf"regexp_replace({x}, '([bB][uU][gG])[ \t\n\r\f\v]+([0-9]+)', '\1 #\2', 'g')"


MAP_IDENTITIES_SQL = f"""
SELECT export_file, record_pos,
  {_person_sql("reporter")} AS reporter,
  {_person_sql("assigned_to")} AS assignee,
  cc AS ccs,
  list_transform(long_desc, lambda c: {_person_sql("c.who")}) AS authors,
  CASE WHEN starts_with({_person_sql("assigned_to")}, '@')
       THEN [substr(assigned_to._VALUE, 2)] ELSE CAST([] AS VARCHAR[]) END AS assignees
FROM xml_bugs"""

_ATTACHMENT_SUMMARY_SQL = (
    "'> Attached file: ' || coalesce(att.filename, '') || ' (' || coalesce(att.type, '') || ', ' "
    "|| coalesce(att.size, '') || ' bytes)' || chr(10) || '> Description:   ' || coalesce(att.desc, '')"
)

RENDER_XML_COMMENTS_SQL = f"""
WITH c AS (
  SELECT export_file, record_pos, attachment, CAST(pos AS INTEGER) AS pos, c.*,
         {_person_sql("c.who", "''")} AS author
  FROM (SELECT export_file, record_pos, attachment, unnest(range(len(long_desc))) AS pos,
               unnest(long_desc) AS c
        FROM xml_bugs WHERE len(long_desc) > 0)
  WHERE coalesce(c._isprivate = '1', false) = false),
a AS (
  SELECT *, list_filter(coalesce(attachment, []), lambda x: x.attachid = attachid
                        AND coalesce(x._isprivate = '1', false) = false)[1] AS att
  FROM c)
SELECT export_file, record_pos, pos,
  '## Bugzilla Comment ID: ' || {_bug_refs_sql("coalesce(commentid, '')")}
  || chr(10) || 'Date: ' || {_bug_refs_sql("coalesce(bug_when, '')")}
  || chr(10) || 'From: ' || {_bug_refs_sql("author")}
  || chr(10) || chr(10) || {_bug_refs_sql("coalesce(thetext, '')")} || chr(10) || chr(10)
  || CASE WHEN att IS NULL THEN ''
          ELSE {_bug_refs_sql(_ATTACHMENT_SUMMARY_SQL)} || chr(10) || chr(10) END AS body
FROM a"""

DROP_IGNORED_FIELDS_SQL = """
SELECT export_file, record_pos, bug_id, short_desc, component, version, bug_status, resolution, priority,
  bug_severity, creation_ts, delta_ts, reporter, assigned_to, cc, dup_id, dependson, blocked, see_also,
  list_transform(long_desc, lambda c: {'commentid': c.commentid, 'attachid': c.attachid, 'who': c.who,
                                       'bug_when': c.bug_when, 'thetext': c.thetext}) AS long_desc,
  list_transform(attachment, lambda a: {'attachid': a.attachid, 'desc': a.desc, 'filename': a.filename,
                                        'type': a.type, 'size': a.size, 'isurl': a.isurl}) AS attachment,
  cf_browser, keywords
FROM xml_bugs"""

RENDER_XML_BODIES_SQL = rf"""
WITH rc AS ({RENDER_XML_COMMENTS_SQL}),
rel AS ({RENDER_RELATIONS_SQL}),
cm AS (SELECT export_file, record_pos, string_agg(body, chr(10) ORDER BY pos) AS comments
       FROM rc GROUP BY export_file, record_pos),
r AS (SELECT *, regexp_replace(bug_id, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t FROM xml_bugs)
SELECT r.export_file, r.record_pos,
  chr(10) || '# Bugzilla Bug ID: ' || coalesce(nullif(ltrim(r.t, '0'), ''), '0')
  || chr(10) || 'Date: ' || coalesce(r.creation_ts, '')
  || chr(10) || 'From: ' || coalesce({_person_sql("r.reporter")}, '')
  || chr(10) || 'To:   ' || coalesce({_person_sql("r.assigned_to")}, '')
  || chr(10) || 'Version: ' || coalesce(r.version, '') || chr(10)
  || CASE WHEN len(r.cc) > 0 THEN 'CC:   ' || array_to_string(r.cc, ', ') || chr(10) ELSE '' END
  || chr(10)
  || coalesce('Duplicates:   ' || rel.duplicates || chr(10), '')
  || coalesce('Depends on:   ' || rel.depends_on || chr(10), '')
  || coalesce('Blocker for:  ' || rel.blocks || chr(10), '')
  || coalesce('See also:     ' || rel.see_also || chr(10), '')
  || 'Last updated: ' || coalesce(r.delta_ts, '') || chr(10) || chr(10) || chr(10)
  || coalesce(cm.comments, '') AS body
FROM r
JOIN rel ON rel.export_file = r.export_file AND rel.record_pos = r.record_pos
LEFT JOIN cm ON cm.export_file = r.export_file AND cm.record_pos = r.record_pos
WHERE regexp_full_match(r.t, '[0-9]+')"""

# The leaves of the export that are neither converted nor ignored: cf_browser and keywords at
# bug level, isurl in attachments.
UNCONVERTED_FIELDS_REPORT_SQL = """
SELECT export_file, record_pos, field, pos, CAST(length(value) AS INTEGER) AS length, value FROM (
  SELECT export_file, record_pos, 'cf_browser' AS field, CAST(NULL AS INTEGER) AS pos, cf_browser AS value
  FROM xml_bugs
  UNION ALL
  SELECT export_file, record_pos, 'keywords', NULL, keywords FROM xml_bugs
  UNION ALL
  SELECT export_file, record_pos, 'attachment.isurl', CAST(pos AS INTEGER), a.isurl
  FROM (SELECT export_file, record_pos, unnest(range(len(attachment))) AS pos, unnest(attachment) AS a
        FROM xml_bugs WHERE len(attachment) > 0))
WHERE value IS NOT NULL AND value <> ''"""
