"""Sessions, point-in-time features, experiments and the event store on hand-worked rows."""

import re

from conftest import assert_same_rows, data_root
from pyspark.sql import functions as F

from searchlens import schemas
from searchlens.functions import rank_info
from searchlens.plans import event_store, experiments, history, sessions
from searchlens.sources import tables


def events(spark, rows):
    """Rows of (user, search, time, inner text or None); an impression if there is no text."""
    full = [(f"e{k}", ([], None, (search, None, None), None), None, user, text, "x", None if text else "impression", None, None, at, 2024, 3, 1)
            for k, (user, search, at, text) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.EVENT_SCHEMA)


def test_sessions_end_after_a_pause_of_more_than_half_an_hour(spark):
    rows = [("u", "a", 1000, None), ("u", "b", 2800, None), ("u", "b", 2800, None), ("u", "b", 4600, "Good-Fit"),  # pauses of exactly 1800 s
            ("u", "a", 6401, None), ("u", "c", 6401, None),  # one second more: a new session, in which "a" is judged again
            ("v", "a", 1799, None), ("v", "a", 1801, None), ("v", "b", 3599, "Good-Fit"),
            (None, "a", 1, None), ("u", None, 5500, None)]  # no user, no search
    got = sessions.search_sessions(events(spark, rows)).collect()
    assert_same_rows(got, [("u", 1000, 4600, 2, 1, 1, False), ("u", 6401, 6401, 2, 0, 1, True), ("v", 1799, 3599, 2, 1, 1, False)])


def test_history_ends_just_before_the_search(spark):
    def row(search, candidate, action, at):
        return (search, *[None] * 4, candidate, None, None, action, "p", "c", None, None, None, at, None, 2024, 2, 1)

    day = 86400
    rows = [row(None, "x", "impression", 10), row("old", "x", "click_name", day - 1), row("old", "x", "good_fit", day),
            row("new", "x", "not_a_fit", day), row("new", "x", "impression", day + 5), row("new", "y", "click_name", day),
            row("new", "x", "impression", day + 5), row("new", "", "impression", 1), row("undated", "x", "impression", None)]
    expected = [("old", "x", day - 1, 1, 0, 0, 0, day - 11, 4), ("new", "x", day, 1, 1, 0, 0, 1, 1), ("new", "y", day, 0, 0, 0, 0, None, 3),
                ("undated", "x", None, 0, 0, 0, 0, None, 2)]
    activity = spark.createDataFrame(rows, schemas.STORED_ACTIVITY_SCHEMA)
    assert_same_rows(history.point_in_time_features(activity).collect(), expected)
    later = spark.createDataFrame([row("later", c, "good_fit", 3 * day) for c in "xy"], schemas.STORED_ACTIVITY_SCHEMA)
    assert_same_rows(history.point_in_time_features(activity.union(later)).where("search_id <> 'later'").collect(), expected)


def test_history_counts_rows_that_differ_in_any_column(spark):
    def row(search, at, action="impression", shown=None, ranked=None):
        return (search, *[None] * 4, "x", shown, ranked, action, "p", "c", None, None, None, at, None, 2024, 2, 1)

    rows = [row("a", 5, shown=1), row("a", 5, ranked=1), row("a", 5, ranked=1), row(None, 5, "click_good_fit"), row(None, 6, None), row("", 7, None),
            row("b", 9), row("b", None, "bulk_not_a_fit")]
    got = history.point_in_time_features(spark.createDataFrame(rows, schemas.STORED_ACTIVITY_SCHEMA)).collect()
    assert_same_rows(got, [("a", "x", 5, 0, 0, 0, 0, None, 2), ("", "x", 7, 2, 1, 1, 0, 1, 2), ("b", "x", 9, 2, 1, 1, 0, 2, 1)])


def test_experiment_with_one_search_has_no_interval(spark):
    def search(name, kind, good):
        return [(name, *[None] * 4, "c", None, 1, action, "p", "c", None, None, kind, 1, None, 2024, 2, 1) for action in ["impression"] * 3 + ["good_fit"] * good]

    rows = search("a", "A", 5) + search("b", "B", 10) + search("c", "B", 0) + search("d", "C", 1) + search("d", "A", 1) + search("e", None, 3)
    got = experiments.experiment_readout(spark.createDataFrame(rows, schemas.STORED_ACTIVITY_SCHEMA)).collect()
    assert_same_rows(got, [("A", "B", 1, 2, 0.2, 0.2, 0.0, None, None)])


def test_rebuilding_a_rebuilt_store_changes_only_copies(spark, scratch):
    source = tables.read_events(spark, data_root("odd"))
    first = event_store.rebuild_event_store(source, f"{scratch}/store").collect()
    assert sum(r.copies for r in first) == source.count()
    store = spark.read.schema(schemas.EVENT_SCHEMA).parquet(f"{scratch}/store")
    again = event_store.rebuild_event_store(store, f"{scratch}/again").collect()
    assert_same_rows(again, [(*r[:3], 1) for r in first])
    assert_same_rows([(r[0],) for r in store.select(F.to_json("payload")).collect()],
                     [(r[0],) for r in source.drop("year", "month", "day").distinct().select(F.to_json("payload")).collect()])
    assert all(len(part.split("=")[1]) == n for r in again for part, n in zip(r.day_folder.split("/"), (4, 2, 2)))


def test_events_are_shuffled_once_unless_one_is_delivered_very_often(spark, scratch):
    usual = events(spark, [("u", "a", 86400 * (k % 3) if k else None, None) for k in range(2000)])
    often = usual.unionAll(usual.where("event_id = 'e7'").withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(500)))).drop("copy"))
    for source, shuffles, copies in ((usual, ["range"], 1), (often, ["hash", "hash"], 501)):
        store = event_store.store_rows(source)
        plan = store.sortWithinPartitions("year", "month", "day")._jdf.queryExecution().executedPlan().toString()
        assert re.findall(r"Exchange (\w+)partitioning", plan) == shuffles
        assert shuffles != ["range"] or plan.count("Sort [") == 1  # which also puts the days in order for the writer
        got = {r.event_id: (r.copies, r.year, r.month, r.day) for r in store.collect()}
        assert len(got) == 2000 and got["e7"] == (copies, 1970, "01", "02") and got["e5"] == (1, 1970, "01", "03")
        undated = event_store.rebuild_event_store(source, f"{scratch}/{shuffles[0]}").where("event_id = 'e0'").collect()
        assert_same_rows(undated, [("e0", " ", None, 1)])


def test_text_after_an_object_makes_it_invalid(spark):
    texts = ['{"searchSample": 5}', ' {"searchSample": 5}\n', '{"searchSample": 5}] x}', '{"searchSample": 5}]}', '{"searchSample": NaN}',
             '{"searchSample": 5},{"a": 1}', '{"searchSample": 5},{"a": 1}] x}', "[5]", "{}"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    got = rows.select(rank_info.quarantine_reason(F.col("t"), rank_info.parse("t"))).collect()
    assert [r[0] for r in got] == [None, None, *["invalid_json"] * 6, "bad_rank"]
