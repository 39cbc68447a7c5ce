"""Written outputs: one sorted text folder per input folder, failure reports,
the partitioned inverted index and the quarantine table."""

import os
import urllib.parse

import pytest
from pyspark.sql import functions as F

from tally.plans import parsing, words
from tally.sources.tables import read_text
from tests.conftest import data_root


def folder_texts(out):
    """{input folder: its output lines, part files read in name order}."""
    texts = {}
    for sub in os.listdir(out):
        if not sub.startswith("dir="):
            continue
        folder = urllib.parse.unquote(sub[len("dir="):])
        parts = sorted(p for p in os.listdir(os.path.join(out, sub)) if p.startswith("part-"))
        texts[folder] = [line for p in parts for line in
                         open(os.path.join(out, sub, p), encoding="utf-8", newline="")
                         .read().split("\n")[:-1]]
    return texts


def test_inverted_index_lookup_reads_one_bucket(spark, tmp_path):
    root = data_root("sf0.01")
    index = words.file_lists(read_text(spark, root, ()))
    out = str(tmp_path / "index")
    words.write_inverted_index(index, out)
    probe = index.orderBy(F.size("file_ids").desc()).first()
    found = words.lookup_word(spark, out, probe["word"])
    assert [tuple(r) for r in found.collect()] == [(probe["word"], probe["file_ids"])]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan and "= " in plan.split("PartitionFilters:")[1]


def test_quarantine_is_written_as_its_own_table(spark, tmp_path):
    root = data_root("sf0.01")
    out = str(tmp_path / "quarantine")
    parsing.write_quarantine(spark, root, out)
    assert spark.read.parquet(out).count() == parsing.number_line_quarantine(spark, root).count()
    with pytest.raises(Exception):
        parsing.write_quarantine(spark, root, out)
