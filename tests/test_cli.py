"""The command line runs a job by name."""

from __future__ import annotations

import pytest

from revlens.__main__ import available_jobs, main

from .conftest import data_dir


def test_jobs_listed():
    jobs = available_jobs()
    assert {"top_rated_details", "ingest_dump", "business_summary", "dedup_reviews"} <= set(jobs)


def test_main_writes_result(spark, tmp_path):
    out = str(tmp_path / "result")
    main(["kind_counts", data_dir("odd"), "--write", out, "--show", "0"])
    assert spark.read.parquet(out).count() > 0


def test_text_folders_with_search_text_and_own_lookup(spark, tmp_path):
    # Made-up dump lines: a review file and a separate business file.
    def line(**at):
        fields = {"text": 1, "business_id": 2, "full_address": 3, "user_id": 8, "stars": 20, "type": 22}
        row = ["x"] * 24
        for name, value in at.items():
            row[fields[name]] = value
        return "::".join(row)

    (tmp_path / "reviews").mkdir()
    (tmp_path / "businesses").mkdir()
    lines = [line(type="review", business_id=b, user_id="u" + b, text="a\tb\r", stars=s) for b, s in (("1", "5"), ("2", "4"))]
    (tmp_path / "reviews" / "a.csv").write_text("\n".join(lines) + "\n", newline="")
    (tmp_path / "businesses" / "b.csv").write_text(line(type="business", business_id="2", full_address="12 Elm Road") + "\n")
    out = str(tmp_path / "located")
    main(["reviews_by_location", str(tmp_path / "reviews"), "--lookup", str(tmp_path / "businesses"), "--needle", "elm", "--write", out])
    assert [tuple(r) for r in spark.read.parquet(out).collect()] == [("u2", "a\tb\r")]
    main(["top_rated", str(tmp_path / "reviews"), "--k", "1", "--write", str(tmp_path / "top")])
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "top")).collect()] == [("1", 5.0)]


def test_seven_jobs_over_text_files(spark, tmp_path):
    # Made-up dump lines, one file for each kind and one with all of them.
    def line(**at):
        fields = {"text": 1, "business_id": 2, "full_address": 3, "categories": 10, "user_id": 8, "stars": 20, "type": 22}
        row = ["x"] * 24
        for name, value in at.items():
            row[fields[name]] = value
        return "::".join(row)

    kinds = {
        "review": [line(type="review", business_id=b, user_id=u, text="t" + u, stars=s) for b, u, s in (("1", "u1", "5"), ("1", "u2", "4"), ("2", "u3", "3"))],
        "business": [line(type="business", business_id=b, full_address=a) for b, a in (("1", "9 Elm Road"), ("2", "3 Oak Hill"))],
        "user": [line(type="user", user_id="u1")],
    }
    for kind, lines in {**kinds, "all": sum(kinds.values(), [])}.items():
        (tmp_path / f"{kind}.csv").write_text("\n".join(lines) + "\n")
    inputs = ["--reviews", f"{tmp_path}/review.csv", "--businesses", f"{tmp_path}/business.csv", "--users", f"{tmp_path}/user.csv"]
    searched = ["--needle", "Oak", "--place", "ELM", "--k", "1"]
    out = str(tmp_path / "lines")
    main(["run_text_jobs", f"{tmp_path}/all.csv", *inputs, *searched, "--out", f"{tmp_path}/out", "--write", out, "--show", "0"])
    found = {}
    for row in spark.read.parquet(out).collect():
        found.setdefault(row.job, []).append(row.line)
    assert [found[job] for job in ("review_count", "business_count", "user_count")] == [["review\t3"], ["business\t2"], ["user\t1"]]
    assert found["businesses_by_address"] == ["2"]
    assert found["top_rated"] == ["1\t4.5"]
    assert [row.split("\t")[0] for row in found["top_rated_details"]] == ["1"]
    assert sorted(found["reviews_by_location"]) == ["u1\ttu1", "u2\ttu2"]
    assert {p.name for p in (tmp_path / "out").iterdir()} == set(found)
    with pytest.raises(SystemExit):
        main(["run_text_jobs", f"{tmp_path}/all.csv"])
