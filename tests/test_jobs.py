"""What the runnable jobs write: text exports, saved tables, quarantine, figures, reruns."""

from __future__ import annotations

import glob
import json
import os

import pytest

from revlens.jobs import dump_jobs, table_jobs
from revlens.plans import combined_queries as C
from revlens.sources import versioned
from revlens.sources.tables import reviews

from .conftest import data_dir, duck, rows_of


def text_of(folder: str) -> str:
    out = ""
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(path, encoding="utf-8") as fh:
            out += fh.read()
    return out


def test_count_job_writes_one_line_and_refuses_existing(spark, tmp_path):
    folder = str(tmp_path / "count")
    result = dump_jobs.review_count(spark, data_dir("sf0.01"), out_dir=folder)
    n = result.first()["n"]
    assert text_of(f"{folder}/counts") == f"review\t{n}\n"
    with pytest.raises(Exception):
        dump_jobs.review_count(spark, data_dir("sf0.01"), out_dir=folder)


def test_top_rated_text_prints_doubles(spark, tmp_path):
    folder = str(tmp_path / "top")
    rows = dump_jobs.top_rated(spark, data_dir("sf0.01"), out_dir=folder).collect()
    lines = text_of(f"{folder}/top").splitlines()
    assert len(lines) == len(rows) == 10
    # Ids are written as found, so a padded id may itself end in a tab; the rating is after the last tab.
    ratings = [line.rsplit("\t", 1)[1] for line in lines]
    assert all(r == "NaN" or "." in r for r in ratings)
    assert [r["business_id"] for r in rows] == [line.rsplit("\t", 1)[0] for line in lines]


def test_top_rated_details_rerun_in_same_folder(spark, tmp_path):
    folder = str(tmp_path / "details")
    first = rows_of(dump_jobs.top_rated_details(spark, data_dir("sf0.01"), out_dir=folder))
    # A partial intermediate left by a stopped run is ignored and a complete one reused.
    spark.range(1).write.parquet(f"{folder}/means/v000009-stopped/data")
    second = rows_of(dump_jobs.top_rated_details(spark, data_dir("sf0.01"), out_dir=folder))
    assert first == second
    assert len(versioned.committed_versions(spark, f"{folder}/means")) == 1


def test_ingest_dump_once_with_figures(spark, tmp_path):
    folder = str(tmp_path / "ingest")
    loaded = dump_jobs.ingest_dump(spark, data_dir("odd"), out_dir=folder)
    n = loaded.count()
    again = dump_jobs.ingest_dump(spark, data_dir("odd"), out_dir=folder).count()
    assert n == again
    version = versioned.latest_version(spark, f"{folder}/tables")
    figures = json.loads(text_of(f"{version}/_figures"))
    lines = duck(data_dir("odd")).execute("SELECT count(*) FROM dump_lines").fetchone()[0]
    assert figures["lines_read"] == lines
    assert figures["accepted"] == n
    assert figures["accepted"] + figures["rejected"] == lines


def test_reviews_by_location_counts_every_line(spark, tmp_path):
    folder = str(tmp_path / "loc")
    rows = dump_jobs.reviews_by_location(spark, data_dir("odd"), out_dir=folder).count()
    figures = json.loads(text_of(f"{folder}/_figures"))
    assert figures["lines_read"] == duck(data_dir("odd")).execute("SELECT count(*) FROM dump_lines").fetchone()[0]
    assert rows == len(text_of(f"{folder}/rows").splitlines())


def test_line_validation_writes_quarantine(spark, tmp_path):
    folder = str(tmp_path / "val")
    result = dump_jobs.line_validation(spark, data_dir("odd"), out_dir=folder)
    rejected = result.where("NOT valid").count()
    assert spark.read.parquet(f"{folder}/quarantine").count() == rejected


def test_business_means_reads_saved_table(spark, tmp_path):
    folder = str(tmp_path / "means")
    result = table_jobs.business_means(spark, data_dir("odd"), out_dir=folder)
    assert "FileScan parquet" in result._jdf.queryExecution().executedPlan().toString()
    assert folder in result.inputFiles()[0]


def test_reload_equals_export(spark, tmp_path):
    exported = table_jobs.export_review_counts(spark, data_dir("odd"), out_dir=str(tmp_path / "e"))
    reloaded = table_jobs.reload_review_counts(spark, data_dir("odd"), out_dir=str(tmp_path / "r"))
    assert sorted(tuple(r) for r in exported.collect()) == sorted(tuple(r) for r in reloaded.collect())


def union_find_components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for business, user in pairs:
        a, b = find(("b", business)), find(("u", user))
        if a != b:
            parent[a] = b
    groups = {}
    for node in list(parent):
        if node[0] == "b":
            groups.setdefault(find(node), []).append(node[1])
    return {b: min(members) for members in groups.values() for b in members}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_co_review_components_brute_force(spark, scale):
    folder = data_dir(scale)
    pairs = duck(folder).execute(
        r"SELECT DISTINCT regexp_replace(business_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), user_id "
        "FROM reviews WHERE user_id IS NOT NULL AND user_id <> '' AND user_id <> 'NaN'"
    ).fetchall()
    got = {r[0]: r[1] for r in C.co_review_components(reviews(spark, folder)).collect()}
    assert got == union_find_components(pairs)


def test_businesses_by_address_keeps_address_order(spark, tmp_path):
    from revlens.plans import dump_queries as Q
    from revlens.sources.tables import dump_lines

    folder = str(tmp_path / "ids")
    got = [r[0] for r in dump_jobs.businesses_by_address(spark, data_dir("sf0.01"), out_dir=folder).collect()]
    expected = [r[0] for r in Q.businesses_by_address(dump_lines(spark, data_dir("sf0.01"))).collect()]
    assert got == expected
    assert text_of(f"{folder}/ids").splitlines() == expected


def test_maintenance_jobs_are_idempotent(spark, tmp_path):
    from revlens.jobs import maintenance_jobs
    from revlens.plans import business_queries as B
    from revlens.plans import review_queries as R
    from revlens.sources.tables import businesses

    folder = data_dir("odd")
    for job, expected in [
        (maintenance_jobs.dedup_reviews, R.dedup_reviews(reviews(spark, folder))),
        (maintenance_jobs.upsert_current_businesses, B.current_businesses(businesses(spark, folder))),
    ]:
        out = str(tmp_path / job.__name__)
        first = rows_of(job(spark, folder, out_dir=out))
        again = rows_of(job(spark, folder, out_dir=out))
        assert sorted(first, key=repr) == sorted(again, key=repr) == sorted(rows_of(expected), key=repr)
    out = str(tmp_path / "sums")
    maintenance_jobs.incremental_business_means(spark, folder, out_dir=out, through="2015-12-31")
    result = rows_of(maintenance_jobs.incremental_business_means(spark, folder, out_dir=out))
    expected = rows_of(R.usable_stats(reviews(spark, folder)).select("business_id", "n_rated", "sum_stars", "avg_stars"))
    assert sorted(result, key=repr) == sorted(expected, key=repr)
