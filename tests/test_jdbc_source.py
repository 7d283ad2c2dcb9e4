"""Reading a tracker table over JDBC (an in-process, in-memory Derby database)."""

import os

from bugferry.operators import bugs as bug_ops
from bugferry.sources.tables import Tables, read_jdbc
from tests.compare import rows_of_spark

URL = "jdbc:derby:memory:trackerdb;create=true"


def test_partitioned_jdbc_read_equals_the_table(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    src = Tables(spark, base).bugs.select("bug_id", "short_desc", "bug_status", "reporter", "creation_ts")
    upper = src.toDF(*[c.upper() for c in src.columns])
    upper.write.mode("overwrite").jdbc(URL, "BUGS", properties={"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"})
    df = read_jdbc(spark, URL, "bugs", table="BUGS", partition_column="BUG_ID", num_partitions=4,
                   properties={"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"})
    assert df.rdd.getNumPartitions() == 4
    assert sorted(rows_of_spark(df)) == sorted(rows_of_spark(src))
    selected = bug_ops.select_bugs(df)
    assert selected.count() == src.filter("bug_id >= 2").count()
