"""Hand-built rows for the classification, rank-info, label and metric rules.

All ids, texts and JSON documents below are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from searchlens import schemas
from searchlens.functions import classify, labels, profile_json, rank_info
from searchlens.plans import api_log, jobs, labels as label_plan, metrics


def _one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_action_rules(spark):
    rows = [
        (" Good-Fit ", "bulk_move", "custom"),     # verdict text wins over everything
        ("GOOD_FIT", "good_fit", "click"),
        ("Not-A-Fit", "bulk_move", None),
        ("Good‑Fit", "x", "click"),           # non-ASCII hyphen is not a verdict
        ("", "MORE_TAGS", "Click"),                # both lower-cased before the list test
        ("", "external_link_googleScholar", "click"),  # never matches after lower-casing
        ("Contacted", "bulk_move", "custom"),
        (" Contacted", "bulk_move", "custom"),     # untrimmed: no match
        (None, None, "impression"),
        (None, None, "impression "),
        (None, None, None),
    ]
    got = _one(spark, classify.action(), "inner_text string, event_name string, type string", rows)
    assert got == ["bulk_move_good_fit", "good_fit", "bulk_move_not_a_fit", None, "click_more_tags",
                   None, "contacted", None, "impression", None, None]


def test_action_page_and_page_category(spark):
    pages = _one(spark, classify.action_page(), "module string, event_name string", [
        ("app-candidate-card", "x"), ("App-Candidate-Card", "bulk_move"), ("app-talent_profile", None),
        ("x-talent-profile", "bulk_move"), (None, "bulk_move"), (None, "BULK_MOVE")])
    assert pages == ["candidate_list", "candidate_list", "talent_profile", "talent_profile",
                     "candidate_list", None]
    cats = _one(spark, classify.page_category(), "url string", [
        ("/talent/candidates",), ("project-list/p1/candidates",), ("/project-list/p1/candidates",),
        ("/sourcing_new/p1/search-result",), ("/sourcing_new/p1/search-result/",),
        ("/x/search-result?q=1",), (None,)])
    assert cats == ["project", None, "project", "search_result", None, None, None]


def test_project_id_from_payload_then_url(spark):
    schema = "pid string, url string"
    got = _one(spark, classify.project_id("pid", "url"), schema, [
        ("", "/sourcing_new/pABC/search-result"),
        (None, "/sourcing_new/pABC/search-result"),
        (None, "https://h/project-list/qXY/search-result"),
        (None, "/sourcing_new/p/search-result"),
        (None, "/sourcing_new/search-result"),
        (None, None)])
    assert got == ["", "ABC", "XY", "", None, None]


def test_rank_info_fields(spark):
    schema = "r string"
    rows = [('{"searchSample": 5, "rankVersion": "v1", "recallSource": [0]}',),
            ('{"searchSample": "7", "rankVersion": 3, "recallSource": ["0"]}',),
            ('{"searchSample": 7.9, "recallSource": [1, 2]}',),
            ('{"searchSample": -2.5, "recallSource": [2]}',),
            ('{"searchSample": null, "recallSource": []}',),
            ('{"searchSample": 3, "recallSource": [0, 1, 2]}',),
            ('{"searchSample":12,"sortByCount":',),
            ('undefined',), ('',), (None,), ('[1, 2]',)]
    df = spark.createDataFrame(rows, schema).select(
        rank_info.parse(F.col("r")).alias("f"), rank_info.parse_text(F.col("r")).alias("t"), "r")
    f, t = F.col("f"), F.col("t")
    got = [tuple(x) for x in df.select(
        rank_info.rank_lenient(t), rank_info.rank_strict(f),
        rank_info.model_version_text(t), rank_info.model_version_string(f),
        rank_info.recall_source(t), rank_info.quarantine_reason(F.col("r"), f)).collect()]
    assert got == [
        (5, 5, "v1", "v1", 0, None),
        (7, None, "3", None, None, "bad_rank"),
        (7, None, None, None, 2, "bad_rank"),
        (-2, None, None, None, 1, "bad_rank"),
        (None, None, None, None, None, "bad_rank"),
        (3, 3, None, None, None, None),
        (None, None, None, None, None, "invalid_json"),
        (None, None, None, None, None, "invalid_json"),
        (None, None, None, None, None, "invalid_json"),
        (None, None, None, None, None, "missing"),
        (None, None, None, None, None, "invalid_json"),
    ]


def test_label_and_shard_key(spark):
    got = [tuple(r) for r in spark.createDataFrame(
        [(True, True, "ab"), (False, True, "c"), (None, True, ""), (None, None, None)],
        "g boolean, c boolean, cid string").select(
        labels.relevance_label("g", "c"), labels.shard_key("cid")).collect()]
    assert got == [(4, "b"), (1, "c"), (3, None), (2, None)]


def test_profile_documents(spark):
    docs = [('{"basic": {"name": "A", "current_position": {"position_title": "  Data Engineer "}}}',),
            ('{"basic": {"current_position": {"position_title": 42}}}',),
            ('{"basic": "flat"}',), ('{"other": 1}',), ('{"basic": {"name": "B"',), (None,)]
    df = spark.createDataFrame(docs, "oridata string")
    got = [tuple(r) for r in df.select(
        profile_json.normalized_title(), profile_json.position_title_text(), profile_json.problem()).collect()]
    assert got == [("data engineer", "  Data Engineer ", None), (None, "42", None),
                   (None, None, "no_basic"), (None, None, "no_basic"),
                   (None, None, "invalid_json"), (None, None, "null")]


def test_basic_section_keeps_its_json_form(spark):
    # documents made up for this test, some of them deliberately broken
    docs = {'{"basic": {"b": 1, "a": {"z": [1, "x"]}}}': ('{"b":1,"a":{"z":[1,"x"]}}', None),
            '{"basic": "flat"}': ('"flat"', "no_basic"), '{"basic": 5}': ("5", "no_basic"),
            '{"basic": "{}"}': ('"{}"', "no_basic"), '{"basic": [1, 2]}': ("[1,2]", "no_basic"),
            '{"other": {}}': (None, "no_basic"), "{'basic': {}}": (None, "invalid_json"),
            '{"basic": {}} junk': (None, "invalid_json"), "[]": (None, "invalid_json"), "": (None, "invalid_json")}
    df = spark.createDataFrame([(d,) for d in docs], "oridata string")
    got = {r[0]: (r[1], r[2]) for r in df.select("oridata", profile_json.basic_section(), profile_json.problem()).collect()}
    assert got == docs


def _activity(spark, rows):
    cols = ["search_id", "project_id", "user_id", "candidate_id", "team_id", "action", "ranking_position"]
    df = spark.createDataFrame(rows, ", ".join(
        f"{c} {'int' if c == 'ranking_position' else 'string'}" for c in cols))
    for f in schemas.ACTIVITY_SCHEMA.fields:
        if f.name not in cols:
            df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
    return df


def test_metrics_count_rows_and_keep_null_project(spark):
    rows = [("s1", None, "u", "c1", "t", "impression", 1)] * 3 + [
        ("s1", "p1", "u", "c1", "t", "good_fit", None),           # NULL rank only in gf_cnt
        ("s1", "p1", "u", "c2", "t", "bulk_move_good_fit", 0),    # rank 0 passes both cut-offs
        ("s1", "", "u", "c3", "t", "good_fit", 30),
        ("s2", "p2", "u", "c1", "t", "impression", 1),            # not valid: 2 impressions
        ("s2", "p2", "u", "c1", "t", "impression", 1),
        (None, "p3", "u", "c1", "t", "impression", 1)] * 1
    got = sorted((tuple(r) for r in metrics.search_metrics(_activity(spark, rows)).collect()),
                 key=lambda r: (r[1] is not None, r[1] or ""))
    assert [r[:6] for r in got] == [("s1", None, 6, 1, 2, 3), ("s1", "", 6, 1, 2, 3), ("s1", "p1", 6, 1, 2, 3)]
    summary = metrics.search_metrics_summary(_activity(spark, rows)).first()
    assert summary["search_total_cnt"] == 2 and summary["search_valid_cnt"] == 1
    assert summary["gf_ratio"] == 3.0          # three project rows over one valid search


def test_training_labels_cross_searches_and_per_search(spark):
    rows = [("s1", None, "u", "c", "t", "impression", 1),
            ("s2", None, "u", "c", "t", "click_more_tags", 2),
            ("s1", None, "u", "c", "t", "good_fit", 1),
            ("s2", None, "u", "c", "t", "not_a_fit", 2),
            (None, None, "u", "c", "t", "good_fit", 1),
            ("s3", None, "u", "d", "t", "bulk_move_good_fit", 1)]  # bulk verdict alone: no label
    df = _activity(spark, rows)
    crossed = sorted((r["search_id"], r["is_good_fit"], r["label"], r["is_clicked"])
                     for r in label_plan.training_labels(df).collect())
    # 2 searches x 3 distinct (search, verdict) values
    assert len(crossed) == 6 and {r[3] for r in crossed} == {True}
    per = sorted((r["search_id"], r["is_good_fit"], r["label"])
                 for r in label_plan.training_labels_per_search(df).collect())
    assert per == [("s1", True, 4), ("s2", False, 1)]


def test_api_halves_pair_by_smallest_log_id(spark):
    import datetime as dt
    t = dt.datetime(2024, 3, 5, 12)
    rows = [(1, "a", None, "{}", "", "s", "/x", None, None, t, 2024, 3, 5),   # request
            (2, "a", None, "{}", "", "s", "/x", None, None, t, 2024, 3, 5),   # retried request
            (3, "a", None, "", "{r}", "s", "/x", 200, 5, t, 2024, 3, 5),      # response
            (4, "b", None, "", "", "s", "/h", 200, 1, t, 2024, 3, 5),         # both empty: pairs itself
            (5, None, None, "", "", "s", "/h", 200, 1, t, 2024, 3, 5),        # no key: never pairs
            (6, "c", None, None, "{r}", "s", "/x", 200, 1, t, 2024, 3, 5),    # NULL body is not ''
            (7, "d", None, "{}", "", "s", "/x", None, None, t, 2024, 3, 5),   # request on day 5
            (8, "d", None, "", "{r}", "s", "/x", 200, 1, t, 2024, 3, 6)]      # response on day 6
    log = spark.createDataFrame(rows, schemas.API_LOG_SCHEMA)
    got = sorted((r["log_id"], r["requestIdReq"]) for r in api_log.merge_api_log(log, "2024-03-05").collect())
    assert got == [(3, "a"), (4, "b")]
    unmatched = sorted((r["log_id"], r["half"]) for r in api_log.unmatched_api_halves(log, "2024-03-05").collect())
    assert unmatched == [(5, "both"), (6, "neither"), (7, "request")]


def test_dedupe_by_key_keeps_smallest_order(spark):
    from searchlens.operators.dedupe import dedupe_by_key
    df = spark.createDataFrame([("a", 3, "x"), ("a", 1, "y"), ("a", 1, "z"), ("b", None, "w"), ("b", 2, "v")],
                               "k string, o int, v string")
    got = sorted(tuple(r) for r in dedupe_by_key(df, ["k"], ["o"]).collect())
    assert got == [("a", 1, "y"), ("b", None, "w")]


def test_keyed_cells_and_sql_over_view(spark):
    from searchlens.sources import tables
    cells = spark.createDataFrame(
        [("r1", "f1", "name", "old", 1), ("r1", "f1", "name", "new", 2), ("r1", "f2", "legacy_id", "9", 5),
         ("r2", "f1", "name", None, 7), ("r2", "f1", "name", "x", 7), ("r3", "f9", "other", "z", 1)],
        "row_key string, family string, qualifier string, value string, version bigint")
    wide = tables.scan_keyed(cells, {"name": ("f1", "name"), "legacy": ("f2", "legacy_id")})
    assert sorted(tuple(r) for r in wide.collect()) == [("r1", "new", "9"), ("r2", "x", None), ("r3", None, None)]
    picked = tables.sql_over_view(wide, "wide_cells", "SELECT row_key FROM wide_cells WHERE name = :n", {"n": "x"})
    assert [r[0] for r in picked.collect()] == ["r2"]


def test_search_grain_summary_and_latest_task_tagging(spark):
    rows = [("s1", "p1", "u", "c1", "t", "impression", 1)] * 3 + [
        ("s1", "p2", "u", "c1", "t", "good_fit", 1)]
    df = _activity(spark, rows)
    assert metrics.search_metrics_summary(df).first()["gf_ratio"] == 2.0
    assert metrics.search_metrics_summary(df, grain="search").first()["gf_ratio"] == 1.0


def test_dedupe_tasks_tags_each_row_once(spark):
    from conftest import data_root
    from searchlens.plans import activity
    from searchlens.sources import tables
    events = tables.read_events(spark, data_root("sf0.01"))
    base = activity.classified_rows(events).count()
    tagged = activity.user_activity(events, dedupe_tasks=True)
    assert tagged.count() == base


def test_option_paths_on_real_tables(spark):
    from conftest import data_root
    from searchlens.operators import extract
    from searchlens.plans import profiles
    from searchlens.sources import tables
    root = data_root("sf0.01")
    prof = tables.read_profiles(spark, root)
    some = [r["uid"] for r in prof.orderBy("uid").limit(3).collect()]
    got = profiles.profile_multi_get(prof, some + some[:1] + ["no-such-id"])
    assert sorted(r["uid"] for r in got.collect()) == sorted(some)
    events = tables.read_events(spark, root)
    loose = extract.extract_clicks(events).count()
    strict = extract.extract_clicks(events, strict=True)
    assert strict.count() <= loose
    assert strict.where(~strict.action.startswith("click")).count() == 0
    moves = extract.extract_bulk_moves(events, normalize=True)
    assert moves.where(moves.bulk_move.isin("good_fit", "not_a_fit")).count() > 0
    assert moves.where(moves.bulk_move != F.lower(moves.bulk_move)).count() == 0
    with_payload = extract.extract_clicks(events, with_payload=True)
    assert "payload" in with_payload.columns and with_payload.count() == loose


def test_quoted_rank_must_be_a_plain_number(spark):
    values = ["7", " 7.9 ", "7d", "7f", "1e1", "x"]
    df = spark.createDataFrame([(v,) for v in values], "searchSample string").select(F.struct("searchSample").alias("f"))
    assert [r[0] for r in df.select(rank_info.rank_lenient(F.col("f"))).collect()] == [7, 7, None, None, 10, None]


def test_day_without_search_ids_has_a_quality_row(spark):
    # one made-up impression without a search
    df = spark.createDataFrame([(None, None, "impression", 1, 2024, 2, 3)],
                               "search_id string, project_id string, action string, ranking_position int, year int, month int, day int")
    rows = metrics.daily_search_quality(df).collect()
    assert [tuple(r)[1:] for r in rows] == [(0, 0, None, None, None, None, None)]


def test_quarantine_is_replaced_and_can_be_empty(spark, scratch):
    schema = schemas.EVENT_SCHEMA
    bad = spark.createDataFrame([{"event_id": "e", "payload": {"candidate_records": [
        {"candidate_id": "c", "candidate_rank_info": "not JSON"}]}, "year": 2024, "month": 3, "day": 1}], schema)
    path = scratch + "/quarantine-test"
    assert jobs.rank_info_quarantine_job(bad, path).count() == 1
    assert jobs.rank_info_quarantine_job(bad.where("event_id IS NULL"), path).count() == 0


def test_rank_info_must_be_one_json_object(spark):
    # made-up texts, most of them deliberately broken
    cases = {'{"searchSample": 5}': 5, ' {"searchSample": 5}\n': 5, "{'searchSample': 5}": None, '{"searchSample": 5} junk': None,
             '{"searchSample": 5},{"searchSample": 6}': None, '{"searchSample": 5}]': None, '{"searchSample": 5': None, "[1]": None, "": None}
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select(
        "t", rank_info.rank_lenient(rank_info.parse_text("t")), rank_info.rank_strict(rank_info.parse("t")),
        rank_info.quarantine_reason("t", rank_info.parse("t"))).collect()
    assert {tuple(r) for r in rows} == {(t, n, n, None if n else "invalid_json") for t, n in cases.items()}
