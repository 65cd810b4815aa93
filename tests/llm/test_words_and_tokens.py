"""Token files, spelling variants and ranked search on small made-up rows, against plain versions."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from revlens.llm import lexical, spelling, token_files
from revlens.llm.bpe import default_vocabulary

SCHEMA = "doc_id long, text string, part string, n long"
#: Made-up texts with odd white space, special tokens and characters.
TEXTS = [
    "a plain line, and a plain line",
    " begins with a space",
    "two  spaces, three   spaces \n and\n\nlines ",
    "tab \t tab\n \nend\n",
    "<|endoftext|> stands<|endoftext|>inside <| endoftext|>",
    "naïve ñandú 東京 😀 it's 12,345.6 we'll",
    "   x \x1c y\x85 z",
    "",
    " ",
    None,
]


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "kept", None) for i, t in rows], SCHEMA)


def test_token_files_hold_the_ids_of_the_library(spark, tmp_path):
    rows = [(i * 7 - 20, t) for i, t in enumerate(TEXTS)] + [(1, "same id"), (1, "same id"), (None, "no id")]
    token_files.write_tokens(_docs(spark, rows).repartition(3), str(tmp_path / "t"))
    found = token_files.read_tokens(spark, str(tmp_path / "t")).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(default_vocabulary())
    expected = [(i, tokenizer.encode(t or "", add_special_tokens=False).ids + [0]) for i, t in rows]
    assert sorted(((r.doc_id, r.ids) for r in found), key=str) == sorted(expected, key=str)
    assert [r.doc_id for r in found] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i or 0))
    assert [r.start for r in found] == np.cumsum([0] + [r.n_tokens for r in found])[:-1].tolist()
    sequence = [x for r in found for x in r.ids]
    for first, stop in ((0, 5), (3, 40), (len(sequence) - 1, len(sequence) + 9), (7, 7)):
        parts = token_files.tokens_between(spark, str(tmp_path / "t"), first, stop).orderBy("start").collect()
        assert [x for r in parts for x in r.ids] == sequence[first:stop]
        assert not parts or parts[0].start == first
    digest = token_files.read_tokens(spark, str(tmp_path / "t")).select(token_files.ids_crc32("ids")).first()[0]
    assert digest in {zlib.crc32(np.array(ids, dtype="<u4").tobytes()) for _, ids in expected}


def test_no_documents_give_no_tokens(spark, tmp_path):
    token_files.write_tokens(_docs(spark, []), str(tmp_path / "t"))
    assert token_files.read_tokens(spark, str(tmp_path / "t")).count() == 0


def test_remembered_pieces_do_not_change_the_ids(monkeypatch):
    encoding = token_files.load_encoding(default_vocabulary())
    random = np.random.default_rng(5)
    parts = [" ", "  ", "\n", "\t", "a", "Word", "'s", "é", "1", ",", "<|endoftext|>", " "]
    texts = ["".join(random.choice(parts, random.integers(0, 12))) for _ in range(3_000)]
    monkeypatch.setattr(token_files, "REMEMBERED_PIECES", 500)
    encoder = token_files.PieceEncoder(encoding)
    for first in range(0, len(texts), 100):
        some = texts[first : first + 100]
        flat, bounds = encoder.encode(some)
        assert [flat[i:j].tolist() for i, j in zip(bounds[:-1], bounds[1:])] == [encoder.whole(t) for t in some]


def test_spelling_forms_match_a_comparison_of_all_words(spark):
    random = np.random.default_rng(11)
    letters = list("aabé")
    words = {"".join(random.choice(letters, random.integers(5, 9))): int(n) for n in random.geometric(0.05, 400) + 2}
    out = spelling.spelling_forms(spark.createDataFrame(list(words.items()), "word string, n long")).collect()

    def one_edit(a, b):
        if len(a) < len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))

    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None
    assert len(out) == len(words) and sum(f is not None for f in form.values()) > 50
    for r in out:
        root = r.word
        while form[root]:
            root = form[root]
        assert tuple(r) == (r.word, form[r.word], root, words[r.word], len(near[r.word]), words.get(form[r.word]))


def test_words_are_counted_with_their_slips(spark):
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    texts = ["River RIVER riverbank Élan Ñandúes×x", "rivers 東river", None, "", "river_rivers-river"] * 40
    rows = [(i % 90, t) for i, t in enumerate(texts)] + [(None, "river")]
    expected = Counter()
    for i, t in rows:
        for run in re.findall(r"[A-Za-zÀ-ÿ]+", (t or "").translate(low)):
            h = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            expected[run if h % 97 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    got = {r.word: r.n for r in spelling.word_counts(_docs(spark, rows)).collect()}
    assert got == {w: n for w, n in expected.items() if len(w) >= 5 and n >= 3}
    assert spelling.spelling_forms(spelling.word_counts(_docs(spark, []))).count() == 0


def test_ranked_documents_match_single_scores(spark, monkeypatch):
    monkeypatch.setattr(lexical, "TILE_TERMS", 3)
    monkeypatch.setattr(lexical, "TILE_DOCS", 7)
    monkeypatch.setattr(lexical, "GATHERED", 40)
    monkeypatch.setattr(lexical, "BLOCK_ITEMS", 2)
    random = np.random.default_rng(2)
    words = ["a", "B", "ça", "42", "x_y", "東京", "the", "The"]
    docs = [(i, " ".join(random.choice(words, random.integers(0, 9)))) for i in range(120)] + [(3, "a b"), (3, "a b"), (500, None)]
    items = [(1, "A b"), (1, "東京"), (2, "the-the x"), (3, None), (4, "nowhere"), (5, "")]
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def cut(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(low))

    counts = [(i, Counter(cut(t))) for i, t in docs if cut(t)]
    n, total = len(counts), sum(sum(c.values()) for _, c in counts)
    expected = []
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 50 + (50 * sum(c.values()) * n) // total
            score = 0
            for term in set(cut(text)):
                holding = sum(term in other for _, other in counts)
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holding + 1)))
                score += weight * ((1_000_000_000 * c[term]) // (1000 * c[term] + 20 * m))
            scores.append((-score, i))
        expected += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:10], 1) if s]
    asked = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, score int")
    found = lexical.top_documents(_docs(spark, docs).repartition(4), asked, k=10)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert lexical.top_documents(_docs(spark, []), asked).count() == 0
    assert lexical.top_documents(_docs(spark, docs), asked.limit(0)).count() == 0
