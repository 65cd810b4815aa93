"""Businesses compared with one another, phrases and subtotals, against plain versions on made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.operators import nearest, overlaps
from revlens.operators.near_strings import partner_keys, segment_keys
from revlens.plans import bursts, competitors, duplicate_businesses, phrase_index, rating_cube, similar_businesses
from revlens.sources.tables import BUSINESSES_SCHEMA, REVIEWS_SCHEMA, businesses, reviews

from .conftest import assert_same_rows, duck, duck_rows, rows_of

UTC = dt.timezone.utc
START = dt.datetime(2020, 1, 1, tzinfo=UTC)


def review(number, business, user, stars=4.0, when=START, text="ok", sent=0):
    return (f"r{number:05d}", business, user, stars, text, when, when + dt.timedelta(minutes=1 + sent), 0, 0, 0)


def business(key, name="n", address="a", categories="['Food']", at=(0.0, 0.0), is_open=True, city="C", day=0):
    return (key, name, address, city, "CA", categories, *at, 4.0, 1, is_open, START + dt.timedelta(days=day))


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_queries_equal_their_statements(spark, scale, request):
    folder = request.getfixturevalue(scale)
    con, r, b = duck(folder), reviews(spark, folder), businesses(spark, folder)
    assert_same_rows(rows_of(similar_businesses.similar_businesses(r)), duck_rows(con, similar_businesses.SIMILAR_BUSINESSES_SQL))
    assert_same_rows(rows_of(bursts.overlapping_bursts(r)), duck_rows(con, bursts.OVERLAPPING_BURSTS_SQL))
    metres = [[(*row[:3], round(row[3], 3)) for row in rows] for rows in (
        rows_of(competitors.nearest_competitors(b)), duck_rows(con, competitors.NEAREST_COMPETITORS_SQL))]
    assert_same_rows(*metres)


@pytest.mark.parametrize(("min_shared", "marked"), [(1, 64), (2, 64), (3, 64), (3, 2)])
def test_similar_businesses_match_all_pairs(spark, monkeypatch, min_shared, marked):
    monkeypatch.setattr(similar_businesses, "MARKED_REVIEWERS", marked)  # 2 makes most businesses keep busy reviewers
    random = np.random.default_rng(min_shared)
    visits = {(f"b{b:02d}", "u0") for b in range(40)} | {(f"b{b:02d}", "u1") for b in range(0, 40, 2)}
    visits |= {(f"b{b:02d}", f"u{u}") for b, u in random.integers(0, 40, (250, 2)).tolist()}
    rows = [review(i, b + " " * (i % 2), u) for i, (b, u) in enumerate([*sorted(visits), *sorted(visits)[:20]])]
    rows += [review(900, "b00", None), review(901, "b01", "NaN"), review(902, "b02", "")]
    own = defaultdict(set)
    for b, u in visits:
        own[b].add(u)
    expected = set()
    for a in own:
        shared = [(b, len(own[a] & own[b])) for b in own if b != a]
        ranked = sorted((-n / len(own[a] | own[b]), -n, b) for b, n in shared if n >= min_shared)
        expected |= {(a, rank, b, -n, round(-s, 9)) for rank, (s, n, b) in enumerate(ranked[:5], 1)}
    found = similar_businesses.similar_businesses(spark.createDataFrame(rows, REVIEWS_SCHEMA), 5, min_shared)
    assert set(rows_of(found)) == expected


def test_small_businesses_with_too_few_reviewers_in_common_form_no_pairs(spark, monkeypatch):
    kept = []
    stored = similar_businesses.stored
    monkeypatch.setattr(similar_businesses, "stored", lambda df: kept.append(stored(df)) or kept[-1])
    # "u" and "v" reviewed all of the businesses they share, every other reviewer one.
    rows = [review(i, f"b{i:02d}", "u") for i in range(30)] + [review(100 + i, f"b{i:02d}", f"own{i}") for i in range(30)]
    rows += [review(200 + i, f"b{i:02d}", "v") for i in (3, 4)] + [review(300 + i, f"b{i:02d}", "busy") for i in range(10, 50)]
    found = similar_businesses.similar_businesses(spark.createDataFrame(rows, REVIEWS_SCHEMA), k=50)
    shared = {(r.business_id, r.similar_id) for r in found.collect()}
    both = [f"b{i:02d}" for i in range(10, 30)]
    assert shared == {("b03", "b04"), ("b04", "b03")} | set(itertools.permutations(both, 2))
    pairs = next(df for df in kept if df.columns == ["a", "b", "n_shared"])
    assert pairs.count() == len(shared) // 2


def test_a_very_active_reviewer_forms_no_pairs(spark):
    rows = [review(i, f"b{i}", "busy") for i in range(200)] + [review(300 + i, f"b{i}", "u") for i in range(2)]
    found = similar_businesses.similar_businesses(spark.createDataFrame(rows, REVIEWS_SCHEMA))
    assert {(r.business_id, r.similar_id, r.n_shared) for r in found.collect()} == {("b0", "b1", 2), ("b1", "b0", 2)}


def test_every_marked_reviewer_left_out_is_counted(spark):
    rows = [review(100 * b + u, f"b{b}", f"u{u:02d}") for b in range(2) for u in range(70)]
    found = similar_businesses.similar_businesses(spark.createDataFrame(rows, REVIEWS_SCHEMA), min_shared=70)
    assert {(r.business_id, r.similar_id, r.n_shared) for r in found.collect()} == {("b0", "b1", 70), ("b1", "b0", 70)}


def test_counted_pairs_only_meet_the_table_of_businesses(spark):
    visits = spark.createDataFrame([(b, u, 3) for b in range(4) for u in range(3)], "business long, person long, size long")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        pairs = similar_businesses._shared_reviewers(visits, 2)
        plan = pairs._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    assert plan.count("Exchange hashpartitioning") <= 4  # both sides of one join for each end of a pair


@pytest.mark.parametrize("crowd", [1, 64])
def test_nearest_points_match_all_distances(spark, monkeypatch, crowd):
    monkeypatch.setattr(nearest, "CELL_PLACES", crowd)  # 1 makes nearly every level take part
    random = np.random.default_rng(4)
    spots = [(0.0, 180.0), (0.0, -179.999), (0.001, 179.9), (90.0, 10.0), (89.9, -170.0), (-90.0, 0.0)]
    spots += [(37.0 + x, -122.0 + y) for x, y in random.normal(0, 0.01, (60, 2))]
    spots += [(37.0, -122.0)] * 8 + [(x, y) for x, y in zip(random.uniform(-90, 90, 20), random.uniform(-180, 180, 20))]
    points = [(f"p{i:03d}", group, float(x), float(y)) for i, (x, y) in enumerate(spots) for group in ("a", "b", "c") if (i + ord(group)) % 3]
    where = {i: (math.radians(x), math.radians(y)) for i, _, x, y in points}
    groups = defaultdict(set)
    for i, group, _, _ in points:
        groups[i].add(group)

    def km(a, b):
        (p, q), (r, s) = where[a], where[b]
        h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
        return 2 * nearest.EARTH_KM * math.asin(math.sqrt(min(h, 1)))

    table = spark.createDataFrame(points, "id string, group string, latitude double, longitude double")
    found = defaultdict(list)
    for r in nearest.nearest_in_group(table, 3).orderBy("id", "rank").collect():
        found[r.id].append((round(r.km, 6), r.other))
    for i in where:
        others = sorted((round(km(i, j), 6), j) for j in where if j != i and groups[i] & groups[j])
        assert found[i] == others[:3]


def test_closed_and_unplaced_businesses_do_not_compete(spark):
    rows = [
        business("a", at=(0.0, 179.9)), business("b", at=(0.0, -179.9)), business("c", at=(0.0, 1.0), is_open=None),
        business("d", is_open=False), business("e", at=(float("nan"), 0.0)), business("f", at=(None, 0.0)),
        business("g", at=(0.0, 200.0)), business("h", categories="['Bars']"), business("i", categories="[]"),
        business("a ", at=(50.0, 0.0), day=-5),
    ]
    found = competitors.nearest_competitors(spark.createDataFrame(rows, BUSINESSES_SCHEMA)).orderBy("business_id", "rank")
    assert [(r.business_id, r.competitor_id) for r in found.collect()] == [("a", "b"), ("a", "c"), ("b", "a"), ("b", "c"), ("c", "a"), ("c", "b")]
    assert abs(found.first().distance_km - math.radians(0.2) * nearest.EARTH_KM) < 1e-6
    assert competitors.nearest_competitors(spark.createDataFrame([], BUSINESSES_SCHEMA)).count() == 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def misspelled(random, text, n):
    for _ in range(n):
        at, kind = int(random.integers(0, len(text) + 1)), random.integers(0, 3)
        text = text[:at] + ("" if kind == 0 else "é") + text[at + (kind != 1) :]
    return text


@pytest.mark.parametrize("most", [1, 2, 3])
def test_near_strings_share_a_key(spark, most):
    random = np.random.default_rng(most)
    texts = ["".join(random.choice(list("abc é"), random.integers(0, 14))) for _ in range(600)]
    pairs = [(t, misspelled(random, t, most)) for t in texts]
    table = spark.createDataFrame(pairs, "a string, b string")
    shared = F.arrays_overlap(segment_keys(F.col("a"), most), partner_keys(F.col("b"), most))
    missed = table.where(~shared).collect()
    assert not missed


def test_duplicates_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(duplicate_businesses, "SHARED_PART", 3)
    random = np.random.default_rng(6)
    streets, names = ["12 Main  St, Palo Alto", "7 Ä Way"], ["Café  Roma", "Joe's", "Bo"]
    plain, rows = {}, []
    for i in range(90):
        name = misspelled(random, names[i % 3], int(random.integers(0, 3)))
        address = misspelled(random, streets[i % 2], int(random.integers(0, 3)))
        rows.append(business(f"b{i:02d}", name.upper() if i % 2 else name, f" {address}\t"))
        plain[f"b{i:02d}"] = tuple(" ".join(x.lower().split()) for x in (name, address))
    rows += [business("x1", "Joe's", "NaN"), business("x2", "Joe's", "NaN"), business("x3", None, "s"), business("x4", " ", "s")]
    expected = set()
    for a, b in itertools.combinations(sorted(plain), 2):
        found = [edits(x, y) for x, y in zip(plain[a], plain[b])]
        if all(plain[a] + plain[b]) and max(found) <= 2:
            expected.add((a, b, *found))
    table = spark.createDataFrame(rows, BUSINESSES_SCHEMA)
    assert len(expected) > 50 and set(rows_of(duplicate_businesses.duplicate_businesses(table))) == expected


def test_intervals_meet_once(spark):
    random = np.random.default_rng(9)
    rows = [(f"k{random.integers(0, 20)}", int(s), int(s + n)) for s, n in zip(random.integers(-(1 << 45), 1 << 45, 150), 2 ** random.integers(0, 47, 150))]
    rows += [("long", -(1 << 50), 1 << 50), ("a", 5, 5), ("b", 5, 9), ("c", 9, 9), ("b", 10, 11)]
    pairs = overlaps.overlapping(spark.createDataFrame(rows, "who string, start long, end long"), "who").collect()
    found = sorted(tuple(sorted((tuple(r.earlier), tuple(r.later)))) for r in pairs)
    rows = sorted(rows)
    assert found == [(a, b) for a, b in itertools.combinations(rows, 2) if a[0] != b[0] and a[1] <= b[2] and b[1] <= a[2]]


def test_phrases_are_found_in_the_stored_index(spark, tmp_path):
    texts = {"r1": "Very, GOOD! very\ngood", "r2": "good very", "r3": "very really good", "r4": "very goods", "r5": "ha ha ha", "r6": None, "r7": "old"}
    rows = [(i, "b ", "u", 4.0, t, START, START, 0, 0, 0) for i, t in texts.items()]
    rows.append(("r7", "c", "u", 4.0, "new very good", START, START + dt.timedelta(days=1), 0, 0, 0))
    phrase_index.write_index(spark.createDataFrame(rows, REVIEWS_SCHEMA), str(tmp_path / "words"))
    index = phrase_index.stored_index(spark, str(tmp_path / "words"))

    def search(phrase):
        return {r.review_id: r.n_matches for r in phrase_index.find_phrase(index, phrase).collect()}

    assert search("very good") == {"r1": 2, "r7": 1}
    assert search("HA-ha") == {"r5": 2} and search("ha ha ha") == {"r5": 1} and search("ha ha ha ha") == {}
    assert search("good") == {"r1": 2, "r2": 1, "r3": 1, "r7": 1} and search("?!") == {} and search("old") == {}
    plan = phrase_index.find_phrase(index, "very good")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(word" in plan


def test_a_review_is_indexed_in_one_file(spark, tmp_path):
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
        made = spark.range(40).select(
            F.concat(F.lit("r"), "id").alias("review_id"), F.lit("b").alias("business_id"), F.lit(at).alias("ingested_at"),
            F.concat_ws(" ", *(F.concat(F.lit(letter), F.col("id") % 7) for letter in "azmazq")).alias("text"),
        )
        phrase_index.write_index(made, str(tmp_path / "words"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)
    found = phrase_index.stored_index(spark, str(tmp_path / "words")).withColumn("file", F.input_file_name())
    assert found.select("review_id", "file").distinct().count() == 40 and found.select("file").distinct().count() > 1
    places = {r.word: r.places for r in found.where("review_id = 'r8'").collect()}
    assert places == {"a1": [0, 3], "z1": [1, 4], "m1": [2], "q1": [5]}


def test_more_reviews_are_indexed_by_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(phrase_index, "REVIEWS_A_FILE", 10)
    rows = [review(i % 300, "b", "u", text=f"very good {i}" if i % 7 else None, sent=i) for i in range(400)]
    phrase_index.write_index(spark.createDataFrame(rows, REVIEWS_SCHEMA), str(tmp_path / "words"))
    index = phrase_index.stored_index(spark, str(tmp_path / "words"))
    per_file = index.groupBy(F.input_file_name()).agg(F.countDistinct("review_id")).collect()
    assert len(per_file) > 20 and max(n for _, n in per_file) < 40
    latest = {i % 300: i for i in range(400)}
    found = {(r.review_id, r.n_matches) for r in phrase_index.find_phrase(index, "very good").collect()}
    assert found == {(f"r{number:05d}", 1) for number, i in latest.items() if i % 7}


def test_subtotals_match_plain_counts(spark):
    rows = [review(i, f"b{i % 5}", f"u{i % 37}", float(i % 6) or None, START + dt.timedelta(days=9 * i)) for i in range(200)]
    rows += [review(3, "b3", "u1", 5.0, START, sent=99_999), review(500, "b1", "NaN", float("nan")), review(501, "gone", None)]
    places = [
        business("b0", categories="['A', 'B']"), business("b1", categories="['B']", city="D"), business("b2", categories="[]"),
        business("b3", categories=None, city=None), business("b4", categories="['A']", city="D"),
    ]
    categories = {"b0": ["A", "B"], "b1": ["B"], "b4": ["A"]}
    where = {"b0": ("C", "CA"), "b1": ("D", "CA"), "b2": ("C", "CA"), "b3": (None, "CA"), "b4": ("D", "CA")}
    latest = {r[0]: r for r in rows}.values()
    groups = defaultdict(list)
    for r in latest:
        for with_place, with_category, with_year in itertools.product((0, 1), repeat=3):
            level = ",".join(n for n, used in (("place", with_place), ("category", with_category), ("year", with_year)) if used)
            for category in categories.get(r[1], []) if with_category else [None]:
                place = where.get(r[1], (None, None)) if with_place else (None, None)
                groups[level, *place, category, r[5].year if with_year else None].append(r)
    found = rating_cube.rating_cube(spark.createDataFrame(rows, REVIEWS_SCHEMA), spark.createDataFrame(places, BUSINESSES_SCHEMA))
    found = {tuple(r)[:5]: tuple(r)[5:] for r in found.collect()}
    assert found.keys() == groups.keys()
    for key, (n, mean, reviewers) in found.items():
        stars = [r[3] for r in groups[key] if r[3] is not None and not math.isnan(r[3])]
        users = {r[2] for r in groups[key]} - {None, "NaN"}
        assert n == len(groups[key]) and abs(reviewers - len(users)) <= max(1, 0.1 * len(users))
        assert mean is None and not stars or abs(mean - sum(stars) / len(stars)) < 1e-9
    none = rating_cube.rating_cube(spark.createDataFrame([], REVIEWS_SCHEMA), spark.createDataFrame(places, BUSINESSES_SCHEMA))
    assert none.count() == 0
