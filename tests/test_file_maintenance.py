"""Incomplete loads and merged small files, over small tables made up here."""

import os

import pytest

from tally.plans import compaction


def test_a_damaged_merged_file_is_reported(spark, tmp_path):
    rows = spark.createDataFrame([("/d", 0, "one"), ("/d", 0, "two")], "dir string, part_no long, line string")
    rows.where("line = 'one'").withColumnRenamed("line", "value").write.partitionBy("dir", "part_no").text(f"{tmp_path}/out")
    with pytest.raises(RuntimeError, match="lacks 1 lines"):
        compaction._check_lines(spark, rows, f"{tmp_path}/out")
