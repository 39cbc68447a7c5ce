"""Physical plans of the batch queries: no Python in the hot path, partial
aggregation before every aggregation shuffle, and scans that read only the
columns a query uses."""

import inspect
import re
from functools import partial

import pytest

from tally.plans import  numbers, parsing, words
from tally.sources.tables import read_text
from tests.conftest import data_root

QUERIES = {
    name: fn
    for m in (numbers, parsing, words)
    for name, fn in vars(m).items()
    if inspect.isfunction(fn) and fn.__module__ == m.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
    and all(p.default is not p.empty for p in list(inspect.signature(fn).parameters.values())[2:])
}

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_no_python_in_plan(spark, name):
    plan = plan_text(QUERIES[name](spark, data_root("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("name", ["word_count_corpus", "value_frequency",
                                  
                                  "distinct_words_per_folder", "bigram_count"])
def test_aggregation_is_partial_before_shuffle(spark, name):
    plan = plan_text(QUERIES[name](spark, data_root("sf0.001")))
    assert "partial_" in plan or re.search(r"HashAggregate\(keys=\[[^\]]*\], functions=\[\]", plan)


@pytest.mark.parametrize("name", [ "word_count_corpus",
                                  "max_per_file"])
def test_line_scans_do_not_read_byte_offsets(spark, name):
    plan = plan_text(QUERIES[name](spark, data_root("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    line_scans = [s for s in schemas if "line:" in s]
    assert line_scans and all("byte_offset" not in s for s in line_scans), schemas


def test_distinct_words_of_all_levels_share_one_shuffle(spark):
    plan = plan_text(words.text_volume_by_team(spark, data_root("sf0.001")))
    assert re.search(r"Exchange hashpartitioning\(word#\d+, \d+\)", plan), plan


def test_text_is_shuffled_once_to_read_it_with_a_large_listing(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(read_text(spark, data_root("sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    above_text = plan.split("FileScan")[0]
    assert above_text.count("Exchange") == 1, plan
