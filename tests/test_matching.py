"""Keyword rules: as-of rule sets, whole-word matching and tags."""

from __future__ import annotations

import datetime as dt

from opinionflow.operators import feed as FD
from opinionflow.schemas import MATCH_RULES

D = dt.datetime


def rules_df(spark):
    """Two rule sets, made up for the test."""
    rows = [(1, 1, "star forge", "star forge", D(2026, 3, 1)),
            (2, 1, "Nova", None, D(2026, 3, 1)),
            (3, 1, "!!!", "junk", D(2026, 3, 1)),
            (4, 2, "  Iron Tide ", None, D(2026, 3, 10)),
            (5, 2, "nova drift", "nd", D(2026, 3, 10)),
            (6, 2, "nova  DRIFT", "nd2", D(2026, 3, 10))]
    return spark.createDataFrame(rows, MATCH_RULES)


def posts_df(spark, rows):
    return spark.createDataFrame(rows, "line_no long, id string, text string, received_at timestamp")


def test_whole_words_any_order_any_case(spark):
    posts = posts_df(spark, [(1, "a", "Forge a STAR!", D(2026, 3, 2)), (2, "b", "starforge", D(2026, 3, 2)),
                             (3, "c", "star", D(2026, 3, 2)), (4, "d", "nova star forge", D(2026, 3, 2))])
    got = {r["line_no"]: r["tags"] for r in FD.filter_by_rules(posts, rules_df(spark), 1).collect()}
    assert got == {1: ["star forge"], 4: ["Nova", "star forge"]}


def test_active_set_at_arrival(spark):
    posts = posts_df(spark, [(1, "a", "nova", D(2026, 2, 28)),          # before any set
                             (2, "b", "nova", D(2026, 3, 9, 23, 59)),   # set 1
                             (3, "c", "nova drift", D(2026, 3, 10)),    # set 2 from its set_at on
                             (4, "d", "iron tide", D(2026, 4, 30)),     # set 2, long after
                             (5, "e", "star forge", D(2026, 3, 12))])   # set 2 has no such rule
    got = {r["line_no"]: (r["rule_set"], r["tags"])
           for r in FD.filter_by_active_rules(posts, rules_df(spark)).collect()}
    assert got == {2: (1, ["Nova"]), 3: (2, ["nd", "nd2"]), 4: (2, ["Iron Tide"])}


def test_rule_validation(spark):
    got = {r["rule_id"]: (r["words"], r["status"]) for r in FD.rule_words(rules_df(spark)).collect()}
    assert got[3] == ([], "no_words")
    assert got[5] == (["drift", "nova"], "ok")
    assert got[6] == (["drift", "nova"], "repeat")
    assert got[4][1] == "ok"
