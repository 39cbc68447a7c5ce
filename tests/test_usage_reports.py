"""Runs, sessions, phrases and vocabulary reports over rows made up here."""

import datetime as dt
from collections import defaultdict

from tally.plans import  vocabulary
from tally.plans.words import text_volume_by_team
from tally.sources.tables import SCHEMAS
from tests.compare import duckdb_connection
from tests.conftest import data_root

T0 = dt.datetime(2026, 3, 1)


def tables(spark, root, submissions, events):
    (spark.createDataFrame([(i, T0 + dt.timedelta(seconds=s), u, "j", c, a) for i, s, u, c, a in submissions],
                           SCHEMAS["job_requests"]).write.parquet(f"{root}/job_requests.parquet"))
    (spark.createDataFrame([(i, state, T0 + dt.timedelta(seconds=s), n, None) for i, n, state, s in events],
                           SCHEMAS["run_events"]).write.parquet(f"{root}/run_events.parquet"))


def test_later_days_leave_stored_summaries_unchanged(spark, tmp_path):
    path = f"{tmp_path}/summaries"
    day = lambda n: dt.date(2026, 3, n)

    def store(rows):
        vocabulary.store_daily_summaries(spark.createDataFrame(rows, "dir string, day date, line string"), path)

    store([("/a", day(1), "x y x"), ("/b", day(1), "y z"), ("/a", day(2), None)])
    first = {str(p): p.stat().st_mtime_ns for p in tmp_path.rglob("day=2026-03-01/*.parquet")}
    store([("/a", day(3), "x new"), ("/a", day(9), "last")])
    store([("/a", day(3), "x new")])  # the same day once more
    assert first == {str(p): p.stat().st_mtime_ns for p in tmp_path.rglob("day=2026-03-01/*.parquet")}
    found = vocabulary.distinct_words_of_ranges(spark.read.schema(vocabulary.SUMMARIES).parquet(path), (1, 7))
    assert sorted(tuple(r) for r in found.collect()) == [
        (day(1), 1, 5, 3), (day(1), 7, 5, 3), (day(3), 1, 2, 2), (day(3), 7, 7, 4), (day(9), 1, 1, 1), (day(9), 7, 3, 3)]


def test_estimates_lie_within_five_percent(spark):
    root = data_root("sf0.01")
    found = vocabulary.distinct_words_in_date_ranges(spark, root).collect()
    words = defaultdict(lambda: [0, set()])
    for day, word in duckdb_connection(root).execute("""
            SELECT CAST(timezone('UTC', landed_at) AS DATE), unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+'))
            FROM (SELECT DISTINCT ON (file_id, line_no) * FROM text_lines) JOIN input_files USING (file_id)
            WHERE name NOT LIKE '\\_%' ESCAPE '\\' AND name NOT LIKE '.%'""").fetchall():
        words[day][0] += 1
        words[day][1].add(word)
    assert {(r["last_day"], r["n_days"]) for r in found} == {(d, n) for d in words for n in (7, 30, 90)}
    for r in found:
        days = [words[d] for d in words if 0 <= (r["last_day"] - d).days < r["n_days"]]
        exact = len(set().union(*(w for _, w in days)))
        assert r["n_tokens"] == sum(n for n, _ in days)
        assert r["est_distinct"] == exact if exact < 100 else abs(r["est_distinct"] - exact) <= 0.05 * exact


def test_levels_of_the_text_volume_add_up(spark):
    rows = text_volume_by_team(spark, data_root("odd")).collect()
    sums = {level: [sum(r[c] for r in rows if r["level"] == level) for c in ("n_files", "n_lines", "n_tokens")]
            for level in range(4)}
    assert sums[0] == sums[1] == sums[2] == sums[3] and sums[0][0] > 0
