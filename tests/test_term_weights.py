"""Term weights over small tables made up here."""

import datetime as dt
import math

from tally.plans.words import word_tf_idf
from tally.sources.tables import SCHEMAS


def test_weights_are_right_and_file_totals_do_not_move_the_counts(spark, tmp_path):
    t = dt.datetime(2026, 3, 1)
    files = [(1, "/d", "a", 1, t, t), (2, "/d", "b", 1, t, t), (3, "/d", "_c", 1, t, t)]
    lines = [(1, 1, 0, "x x y"), (1, 1, 0, "x x y"), (1, 2, 6, "x"), (2, 1, 0, "y"), (3, 1, 0, "hidden"), (2, 2, 2, None)]
    for name, rows in (("input_files", files), ("text_lines", lines)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = word_tf_idf(spark, str(tmp_path))
        plan = df._jdf.queryExecution().executedPlan().toString()
        got = sorted(tuple(r) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert got == [(1, "x", 0.75, math.log(2), 0.75 * math.log(2)), (1, "y", 0.25, 0.0, 0.0), (2, "y", 1.0, 0.0, 0.0)]
    assert plan.count("BroadcastHashJoin") == 1 and plan.count("SortMergeJoin") == 1
