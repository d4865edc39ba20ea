"""Opinion shifts, reposts and calibrated probabilities against brute force."""

from __future__ import annotations

import bisect
import datetime as dt
import os
import random
import re
from fractions import Fraction

import pytest
from opinionflow.plans import model, reports, topics


def plain_shifts(days: list[tuple]) -> list[tuple]:
    """Shifts of ``(day, posts, negative)`` rows, by the definition."""

    def split(days: list[tuple]) -> list:
        n, m = (sum(d[i] for d in days) for i in (1, 2))
        scores = []
        for at in range(3, len(days) - 2):
            k, x = (sum(d[i] for d in days[:at]) for i in (1, 2))
            scores.append((Fraction((x * n - k * m) ** 2, n * m * (n - m)) if 0 < m < n else 0, -at))
        if not scores or max(scores)[0] <= Fraction(266, 100):
            return []
        at = -max(scores)[1]
        return [*split(days[:at]), days[at][0], *split(days[at:])]

    shifts = split(days)
    share = [100 * sum(d[2] for d in part) / sum(d[1] for d in part) for part in (
        [d for d in days if bisect.bisect_right(shifts, d[0]) == k] for k in range(len(shifts) + 1))]
    return [(day, pytest.approx(share[k]), pytest.approx(share[k + 1])) for k, day in enumerate(shifts)]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_opinion_shifts(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    by_tag: dict = {}
    for r in spark.read.parquet(os.path.join(tables, "tagged_docs.parquet")).collect():
        time = re.fullmatch(r"(\d{4}-\d\d-\d\d)[T ](\d\d):(\d\d)(:\d\d(\.\d+)?)?", r["doc"]["timestamp"] or "")
        if time and r["doc"]["prediction"] in (0.0, 1.0) and time[2] < "24" and time[3] < "60":
            for tag in set(r["tags"] or ()) - {None}:
                day = by_tag.setdefault(tag, {}).setdefault(time[1], [0, 0])
                day[0] += 1
                day[1] += r["doc"]["prediction"] == 0
    wanted = [(tag, *shift) for tag, days in sorted(by_tag.items()) for shift in plain_shifts([(d, *n) for d, n in sorted(days.items())])]
    got = sorted((r["tag"], str(r["day"]), r["pct_before"], r["pct_after"]) for r in reports.opinion_shift_report(spark, tables).collect())
    assert got == wanted and (wanted or scale != "sf0.1")


def check_groups(posts: list[tuple], got: dict) -> None:
    """At most 1 % of the links are cut, groups hold together, and equal words stay together."""
    words = {i: frozenset(w.lower() for w in re.findall(r"[^\W_]+", text or "")) for i, text in posts}
    ids = [i for i in words if words[i]]
    links = [(a, b) for k, a in enumerate(ids) for b in ids[:k]
             if 5 * len(words[a] & words[b]) >= 4 * len(words[a] | words[b])]
    cut = [(a, b) for a, b in links if got[a][0] != got[b][0]]
    assert len(cut) <= len(links) / 100 and not [x for x in cut if words[x[0]] == words[x[1]]]
    root = {i: i for i in words}

    def find(i: str) -> str:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for a, b in links:
        if got[a][0] == got[b][0]:
            root[find(a)] = find(b)
    groups: dict = {}
    for i, (group, _) in got.items():
        groups.setdefault(group, []).append(i)
    for group, members in groups.items():
        assert group == min(members) and len({find(i) for i in members}) == 1
        assert all(got[i][1] == len(members) for i in members)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_groups_of_landed_reposts(spark, data_root, scratch, scale):
    tables = os.path.join(data_root, scale)
    got = {r["id"]: (r["group_id"], r["n_posts"]) for r in reports.repost_groups(spark, tables, scratch).collect()}
    docs = spark.read.parquet(os.path.join(tables, "tagged_docs.parquet")).select("id", "doc.tweet", "doc.prediction").collect()
    check_groups([(r["id"], r["tweet"]) for r in docs], got)
    share = {r["prediction"]: r["n_posts"] for r in spark.read.parquet(os.path.join(scratch, "share")).collect()}
    firsts = [r["prediction"] for r in docs if got[r["id"]][0] == r["id"]]
    assert share == {p: firsts.count(p) for p in set(firsts)}


def test_calibration_is_the_closest_rising_function(spark, data_root, scratch, capsys):
    tables = os.path.join(data_root, "sf0.01")
    rows = model.calibrated_probabilities(spark, tables, f"{scratch}/model").collect()
    assert "mean squared error" in capsys.readouterr().out and {r["part"] for r in rows} == {"test", "calibration"}
    votes: dict = {}
    for r in rows:
        if r["part"] == "calibration":
            votes.setdefault(r["p_raw"], []).append(r["positive"])
    blocks: list[list] = []  # [sum, number, lowest, highest], pooled while they fall
    for p, found in sorted(votes.items()):
        blocks.append([sum(found), len(found), p, p])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, n, _, high = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2], high]
    points = [(p, total / n) for total, n, low, high in blocks for p in (low, high)]
    for r in rows:
        k = bisect.bisect_left(points, (r["p_raw"], -1.0))
        if k in (0, len(points)) or points[k][0] == r["p_raw"]:
            wanted = points[min(k, len(points) - 1)][1]
        else:
            (x0, y0), (x1, y1) = points[k - 1:k + 1]
            wanted = y0 + (y1 - y0) * (r["p_raw"] - x0) / (x1 - x0)
        assert r["p"] == pytest.approx(wanted, abs=1e-9)
    # Scoring jobs that load the model have the calibrated probability.
    from opinionflow.plans.common import sentiment_model
    loaded = sentiment_model(spark, tables, f"{scratch}/model")
    assert "calibrated" in loaded.transform(spark.createDataFrame([("fine",)], "text string")).columns


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_trending_words(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    posts = []
    for (doc,) in spark.read.parquet(os.path.join(tables, "tagged_docs.parquet")).select("doc").collect():
        time = re.fullmatch(r"(\d{4}-\d\d-\d\d)[T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?", doc["timestamp"] or "")
        if time and doc["tweet"] is not None:
            hour = int(dt.datetime.fromisoformat(f"{time[1]}T{time[2]}:00+00:00").timestamp()) // 3600
            posts.append((hour, {w.lower() for w in re.findall(r"[^\W_]+", doc["tweet"])}))
    got: dict = {}
    for r in reports.trending_words(spark, tables).collect():
        got.setdefault(int(r["hour"].replace(tzinfo=dt.UTC).timestamp()) // 3600, []).append((r["rank"], r["word"], r["n_posts"], r["rise"]))
    hours = sorted({hour for hour, _ in posts})
    assert set(got) <= set(hours)
    for hour in hours[::7]:
        shares: dict = {}
        for k, life in enumerate((6, 168)):
            weights = [(2 ** ((h - hour) / life), words) for h, words in posts if h <= hour]
            total = sum(weight for weight, _ in weights)
            for weight, words in weights:
                for word in words:
                    shares.setdefault(word, [0.0, 0.0])[k] += weight / total
        rises = sorted((-round(100 * (recent - usual), 6), word) for word, (recent, usual) in shares.items())
        wanted = [(k + 1, word, sum(h == hour and word in words for h, words in posts), pytest.approx(-rise, abs=2e-6))
                  for k, (rise, word) in enumerate(rises[:10]) if rise < 0]
        found = sorted(got.get(hour, []))
        assert [x[3] for x in found] == [x[3] for x in wanted]
        assert {x[1] for x in found[:-2]} <= {word for _, word in rises[:12]} and all(
            n == sum(h == hour and word in words for h, words in posts) for _, word, n, _ in found)


def test_distinct_posts_of_ranges(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.01")
    from opinionflow.operators.topics import record_posts
    seen: dict = {}
    for r in record_posts(spark.read.parquet(os.path.join(tables, "topic_log.parquet"))).where("post is not null and id is not null").select(
            "topic", "id", "record_ts").collect():
        seen.setdefault(r["topic"], []).append((r["record_ts"], r["id"]))
    got = topics.distinct_posts_any_range(spark, tables, out_dir=scratch).collect()
    days = {ts.date() for rows in seen.values() for ts, _ in rows}
    assert len({(r["range_start"], r["range_end"]) for r in got}) == 3 * ((max(days) - min(days)).days + 1)
    for r in got:
        exact = len({i for ts, i in seen[r["topic"]] if r["range_start"] <= ts < r["range_end"]})
        assert exact and abs(r["n_ids_est"] - exact) <= max(1, exact / 20)
