"""Reading XML export files: lists stay lists, empty tags stay '', spaces are kept."""

import os
import tempfile

from pyspark.sql import functions as F

from bugferry.operators import xml_export
from bugferry.sources.scans import read_xml_export

# An invented two-record export: one CC, two see-also links, an empty tag, padded id text,
# an attachment with attributes, and a second record with no comments.
EXPORT = """<?xml version="1.0" encoding="UTF-8"?>
<bugzilla version="4.0">
<bug>
  <bug_id> 7</bug_id>
  <creation_ts>2013-05-02 08:41:10 +0200</creation_ts>
  <short_desc>Crash on save</short_desc>
  <delta_ts>2013-05-09 16:05:33 +0200</delta_ts>
  <component>Editor</component>
  <version></version>
  <bug_status>NEW</bug_status>
  <priority>P5</priority>
  <bug_severity>major</bug_severity>
  <reporter name="Ann Example">ann@example.invalid</reporter>
  <assigned_to name="">bob@example.invalid</assigned_to>
  <cc>carol@example.invalid</cc>
  <see_also>https://tracker.example.invalid/show_bug.cgi?id=1</see_also>
  <see_also>https://tracker.example.invalid/show_bug.cgi?id=2</see_also>
  <long_desc isprivate="0">
    <commentid>70</commentid>
    <who name="Ann Example">ann@example.invalid</who>
    <bug_when>2013-05-02 08:41:10 +0200</bug_when>
    <thetext>See bug 3</thetext>
  </long_desc>
  <attachment isobsolete="0" ispatch="0" isprivate="0">
    <attachid>900</attachid>
    <date>2013-05-02 08:52:00 +0200</date>
    <desc>trace</desc>
    <filename>trace.txt</filename>
    <type>text/plain</type>
    <size>12</size>
  </attachment>
</bug>
<bug>
  <bug_id>8</bug_id>
  <short_desc>Second</short_desc>
</bug>
</bugzilla>
"""


def test_export_files_read_with_the_explicit_schema(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "export-000.xml")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(EXPORT)
    df = read_xml_export(spark, path)
    rows = df.orderBy("record_pos").collect()
    assert [r.record_pos for r in rows] == [0, 1]
    first = rows[0]
    assert first.bug_id == " 7"
    assert first.version == ""
    assert first.cc == ["carol@example.invalid"]
    assert len(first.see_also) == 2
    assert first.reporter._name == "Ann Example"
    assert first.long_desc[0].commentid == "70"
    assert first.attachment[0].attachid == "900"
    assert rows[1].long_desc is None
    body = xml_export.render_xml_bodies(df).filter(F.col("record_pos") == 0).first().body
    assert body.startswith("\n# Bugzilla Bug ID: 7\n")
    assert "See also:     https://tracker.example.invalid/show_bug.cgi?id=1, " in body
    assert "See bug #3" in body


def test_several_tasks_share_one_large_file(spark):
    """A file cut into many stretches gives the records and places that it gives as a whole."""
    # An invented export with letters of several bytes, odd tags and one record longer than a stretch.
    texts = ["x" * 9000 if i == 50 else f"Zeile é𝒳 {i}\n&lt;bug&gt; " * (i % 7) for i in range(300)]
    bugs = "".join(f"<bug{' ' * (i % 3)}>\n<bug_id>{i}</bug_id><short_desc>{t}</short_desc></bug>\n" for i, t in enumerate(texts))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("a & b.xml", "c.xml"):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(f'<?xml version="1.0"?><bugzilla version="4.0">{bugs}</bugzilla>\n')
    small = {"spark.sql.files.maxPartitionBytes": "4096", "spark.sql.files.openCostInBytes": "0"}
    whole = {tuple(r) for r in read_xml_export(spark, folder).select("export_file", "record_pos", "bug_id", "short_desc").collect()}
    before = {key: spark.conf.get(key) for key in small}
    try:
        for key, value in small.items():
            spark.conf.set(key, value)
        cut = read_xml_export(spark, folder)
        assert cut.select(F.input_file_name()).distinct().count() > 10
        assert {tuple(r) for r in cut.select("export_file", "record_pos", "bug_id", "short_desc").collect()} == whole
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(whole) == 600 and len({r[0] for r in whole}) == 2
    assert all(str(r[1]) == r[2] and r[3] == texts[r[1]].replace("&lt;", "<").replace("&gt;", ">") for r in whole)
