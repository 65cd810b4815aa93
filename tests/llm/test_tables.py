"""Table operators on small made-up rows with nulls, repeats, ties and empty tables."""

from __future__ import annotations

import hashlib
import json
import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from revlens.llm import block_topk, minhash, mixing, near_texts, order_minhash, quality, tool_calls
from revlens.llm.near_texts import document_classes, one_per_class

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, slot string"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, None, "kept") for i, t, s in rows], SCHEMA)


def test_every_prefix_is_within_a_block_of_its_exact_share():
    for weights in ([5, 3, 2], [1, 1, 1], [97, 2, 1], [7], [33.3**0.5, *(x**0.5 for x in range(1, 20))]):
        blocks = [int(30_000 * w / sum(weights)) + 1 for w in weights]
        slots = mixing.schedule(blocks, weights)
        assert sorted(np.concatenate(slots)) == list(range(sum(blocks)))
        steady = min(own[-1] for own in slots) + 1  # until a source runs out
        assert steady > 20_000
        for own, weight in zip(slots, weights):
            due = np.arange(1, steady + 1) * weight / sum(weights)
            assert (np.abs(np.cumsum(np.isin(np.arange(steady), own)) - due) < 1.001).all()


def test_mix_keeps_every_row_once(spark):
    rows = [(i, f"t{i}", "a" if i % 3 else "b") for i in range(100)] + [(5, "t5", "a"), (None, None, None), (None, "", "b")]
    docs = _docs(spark, rows)
    out = mixing.mixed(docs, {"a": 1, "b": 1}, block_docs=1).orderBy("mix_slot", "mix_place").collect()
    assert sorted(map(str, ((r.doc_id, r.text, r.source) for r in out))) == sorted(map(str, rows))
    assert len({(r.mix_slot, r.mix_place) for r in out}) == len(rows)
    assert abs(sum(r.source == "a" for r in out[:40]) - 20) <= 1
    assert out[-1].source is None  # not among the weights
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_tokens_keep_the_place_in_the_mix(spark, monkeypatch):
    monkeypatch.setattr(corpus_pipeline.bpe, "round_trip", lambda docs: docs.selectExpr("*", "array(1) ids", "text decoded"))
    docs = _docs(spark, [(i, f"t{i}", "a" if i % 3 else "b") for i in range(60)])
    tokens = corpus_pipeline.tokenize(spark, corpus_pipeline.mix_sources(spark, docs, ""), "")
    placed = mixing.mixed(docs).select("doc_id", "mix_slot", "mix_place").collect()
    assert sorted(tokens.select("doc_id", "mix_slot", "mix_place").collect()) == sorted(placed)


def test_best_scores_match_brute_force(spark):
    random = np.random.default_rng(3)
    vectors = random.integers(-3, 4, (300, 4)).tolist()
    rows = [(i % 290, [float(x) for x in v]) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, (7, None), (8, [1.0, None, 0.0, 0.0]), (None, [1.0] * 4)], "vec_id long, embedding array<double>")
    out = block_topk.top_scores(block_topk.whole_numbers(table, scale=1), table["vec_id"] % 50 == 0, k=5)
    got = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in out.collect())
    expected = []
    for i, (q, v) in enumerate(rows):
        if q % 50 == 0:
            scores = sorted((-int(np.dot(v, w)), c) for j, (c, w) in enumerate(rows) if j != i)[:5]
            expected += [(q, rank, c, -s) for rank, (s, c) in enumerate(scores, 1)]
    assert got == sorted(expected)


def test_near_copies_share_a_class_and_one_stays(spark):
    words = [f"w{i}" for i in range(60)]
    near = [" ".join(words[:i] + ["changed"] + words[i + 1 :]) for i in (10, 30, 50)]
    other = " ".join(f"o{i}" for i in range(60))
    rows = [(9, " ".join(words), "a"), *((i, t, "a") for i, t in enumerate(near, 3)), (20, other, "a"), (20, other, "a"), (30, None, "a"), (None, "", "b")]
    docs = _docs(spark, rows)
    classes = order_minhash.near_duplicate_classes(docs)
    got = {(r.doc_id, r.class_id) for r in document_classes(docs, classes).collect()}
    assert got == {(9, 3), (3, 3), (4, 3), (5, 3), (20, 20), (30, 30), (None, 30)}
    kept = one_per_class(docs, classes)
    assert sorted(r.doc_id for r in kept.collect()) == [3, 20, 30] and kept.columns == docs.columns
    by_jaccard = document_classes(docs, minhash.near_duplicate_classes(docs, 0.7))
    assert {(r.doc_id, r.class_id) for r in by_jaccard.collect()} == got
    assert document_classes(docs.limit(0), order_minhash.near_duplicate_classes(docs.limit(0))).count() == 0


def test_copies_that_resemble_only_their_original_share_its_class(spark, monkeypatch):
    # Made-up texts: each copy has other words changed, so two copies differ by more than the bound.
    random = np.random.default_rng(8)
    words = np.array([f"w{i}" for i in range(300)])
    texts = [" ".join(words)]
    for copy in range(40):
        changed = words.copy()
        changed[random.choice(300, 36, replace=False)] = [f"c{copy}x{i}" for i in range(36)]
        texts.append(" ".join(changed))
    monkeypatch.setattr(order_minhash, "order_sketches", lambda texts: [np.array([1])] * len(texts))
    docs = _docs(spark, [(i, t, "a") for i, t in enumerate(texts)])
    classes = document_classes(docs, order_minhash.near_duplicate_classes(docs)).collect()
    assert {r.class_id for r in classes} == {0}


def test_next_document_wraps_around(spark):
    docs = _docs(spark, [(4, "d", "a"), (1, "a", "a"), (2, "b", "a"), (2, "c", "a"), (None, "0", "a")])
    out = {r.text: r.next_text for r in minhash.with_next(docs, ["text"]).collect()}
    assert out == {"0": "a", "a": "b", "b": "c", "c": "d", "d": "0"}


def test_shouting_is_rejected_and_prose_kept(spark):
    # Made-up prose of a small vocabulary, and the same in capitals with marks.
    random = np.random.default_rng(4)
    prose = [" ".join(random.choice(["the", "river", "runs", "under", "old", "stone", "bridges"], 30)) for _ in range(60)]
    shouted = [t.upper().replace(" ", "!! ") for t in prose[:5]]
    docs = _docs(spark, [*((i, t, "a") for i, t in enumerate(prose + shouted)), (99, None, None)])
    labels = spark.createDataFrame([(i, 1, 0) for i in range(50)] + [(None, 1, None)], "doc_id long, quality int, toxic int")
    kept = quality.good_documents(docs, labels)
    assert sorted(r.doc_id for r in kept.collect()) == list(range(60)) and kept.columns == docs.columns


def test_one_trusted_text_does_not_set_the_limit_of_its_language(spark):
    # Made-up prose; one language has a single trusted text, which is easier than the others.
    random = np.random.default_rng(4)
    words = ["the", "river", "runs", "under", "old", "stone", "bridges"]
    prose = [" ".join(random.choice(words, 30)) for _ in range(240)]
    rows = [(i, t, "en" if i < 200 else "xx") for i, t in enumerate(prose)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    ids = spark.range(200, 240).where(~quality._for_counting(F.col("id"))).orderBy("id")
    trusted = ids.first()["id"]
    table = table.withColumn("text", F.when(F.col("doc_id") == trusted, " ".join(["the river"] * 15)).otherwise(F.col("text")))
    labels = spark.createDataFrame([(i, 1) for i in [*range(200), trusted]], "doc_id long, quality int")
    assert quality.judged(table, labels).where("lang = 'xx' and not keep").count() == 0


def test_tool_calls_are_ordered_and_checked(spark):
    # Made-up conversation: the second call needs the result of the first, which arrives late.
    def calls(*made):
        return json.dumps({"content": "", "tool_calls": [{"id": i, "name": n, "arguments": a} for i, n, a in made]})

    messages = [
        (1, 0, "user", "How warm is it?"),
        (1, 1, "assistant", calls(("b", "warmth", {"place": "$a"}), ("a", "place", {}), ("c", "warmth", {"place": 3}))),
        (1, 2, "tool", json.dumps({"tool_call_id": "b", "content": "12"})),
        (1, 3, "tool", json.dumps({"tool_call_id": "a", "content": "Oslo"})),
        (1, 4, "tool", "no object"),
        (None, None, None, None),
    ]
    schemas = {"place": {"type": "object"}, "warmth": {"type": "object", "properties": {"place": {"type": "string"}}}}
    table = spark.createDataFrame(messages, "conv_id long, turn int, role string, text string")
    lines = tool_calls.chat_lines(table, schemas).where("conv_id = 1").orderBy("ready", "depth", "turn", "part").collect()
    order = [(r.kind, r.call_id) for r in lines if r.status == "ok"]
    assert order.index(("call", "a")) < order.index(("result", "a")) < order.index(("call", "b")) < order.index(("result", "b"))
    assert {r.call_id: r.status for r in lines if r.kind == "call"} == {"a": "ok", "b": "ok", "c": "arguments.place: not of type string"}
    assert [r.status for r in lines if r.kind == "result" and r.call_id is None] == ["orphan"]
    assert all(json.loads(r.line) for r in lines)


def test_edited_likeness_matches_single_documents_for_any_ids(spark, monkeypatch):
    monkeypatch.setattr(minhash, "GROUP_ROWS", 4)
    draw = random.Random(3)
    ids = [-(1 << 63), (1 << 63) - 1, -5, 7, *range(100, 130)]
    texts = {i: " ".join(draw.choices("one two three four five six seven".split(), k=draw.randrange(0, 30))) for i in ids}
    docs = spark.createDataFrame([(i, t or None) for i, t in texts.items()], "doc_id long, text string")
    found = {r.doc_id: r for r in minhash.edited_likeness(docs).collect()}
    assert len(found) == len(ids)
    ordered = sorted(ids)
    for own, following in zip(ordered, ordered[1:] + ordered[:1]):
        text, other = texts[own], texts[following]
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + other[:quarter]
        a, b, c = minhash.fingerprints([text, edited, other])
        row = found[own]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (row.fingerprint, row.edited_fingerprint) == (a.tobytes().hex(), b.tobytes().hex())
        assert (row.near_edited, row.near_next) == ((a == b).mean(), (a == c).mean())


def test_stages_return_columns_named_like_their_own_unchanged(spark, tmp_path):
    names = ["toxicity", "text_hash", "row_hash", "text_key", "keeper_id", "doc"]
    rows = [(i, f"The {w} stood by the road and waited for the rain to end.", "en", "s", *names) for i, w in enumerate("cow horse dog".split())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, " + ", ".join(f"{n} string" for n in names))
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for stage in (corpus_pipeline.keep_good_text, corpus_pipeline.drop_toxic, corpus_pipeline.drop_near_duplicates):
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        kept = out.collect()
        assert kept and all(tuple(r)[4:] == tuple(names) for r in kept)


def test_texts_with_only_a_frequent_passage_in_common_are_not_all_compared(spark, monkeypatch):
    # Made-up texts: half of each is a passage that all have, the other half its own words.
    passage = " ".join(f"common{i}" for i in range(200))
    texts = [passage + " " + " ".join(f"own{n}x{i}" for i in range(200)) for n in range(120)]
    texts.append(texts[7].replace("own7x5 ", "changed "))
    compared = []
    verified = near_texts._verified

    def counted(pairs, *others):
        compared.append(pairs.count())
        return verified(pairs, *others)

    monkeypatch.setattr(near_texts, "_verified", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_texts.document_classes(docs, order_minhash.near_duplicate_classes(docs)).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {n: 7 if n == 120 else n for n in range(121)}
    assert sum(compared) <= 2 * len(texts)


def test_texts_a_little_too_far_apart_are_not_all_compared(spark, monkeypatch):
    # Made-up texts: three quarters are a passage that all have, the rest are words that each shares with a few others.
    random = np.random.default_rng(4)
    passage = " ".join(f"common{i}" for i in range(360))
    texts = [passage + "".join(f" other{i}" for i in random.choice(2_000, 120, replace=False)) for _ in range(120)]
    compared = []
    verified = near_texts._verified

    def counted(pairs, *others):
        compared.append(pairs.count())
        return verified(pairs, *others)

    monkeypatch.setattr(near_texts, "_verified", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_texts.document_classes(docs, order_minhash.near_duplicate_classes(docs)).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {n: n for n in range(120)}
    assert sum(compared) <= 2 * len(texts)


def test_the_pairs_of_one_busy_text_are_tested_in_several_tasks(spark):
    # Made-up texts: number 0 is paired with all others but one, which is paired with number 1.
    docs = spark.createDataFrame([(i, f"text {i % 10}") for i in range(700)], "doc_id long, text string")
    keyed = near_texts._keyed(docs)
    texts = keyed.select(F.col("doc_id").alias("node"), *near_texts.KEYS)
    pairs = spark.createDataFrame([(i, 0) for i in range(1, 699)] + [(699, 1)], "a long, b long")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        passed = near_texts._verified(pairs, keyed, texts, lambda a, b: a[-1] != "3")
    finally:
        spark.conf.set(merging, before)
    assert passed.columns == ["a", "b"]
    found = passed.withColumn("file", F.input_file_name()).collect()
    assert sorted((r.a, r.b) for r in found) == [(i, 0) for i in range(1, 699) if i % 10 != 3] + [(699, 1)]
    assert len({r.file for r in found if r.b == 0}) > 1
