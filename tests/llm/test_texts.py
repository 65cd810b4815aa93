"""Text operators on small made-up texts, against brute force or the reference tokenizer."""

from __future__ import annotations

import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revlens.llm import bpe, html_text, licences, minhash, near_texts, order_minhash, quality, tool_calls, toxicity

ODD_TEXTS = [None, "", " ", "one", "a b c", "İstanbul’da 12 çay", "x" * 3000, "the " * 5000, "\n\n tabs\t\tand  spaces ", "日本語 🎉🎉 text"]


@pytest.fixture(scope="module")
def codec(tmp_path_factory):
    path = str(tmp_path_factory.mktemp("lexicon") / "words.npy")
    np.save(path, bpe.flat_lexicon(bpe.default_vocabulary()))
    return bpe.Codec(bpe.default_vocabulary(), bpe.read_lexicon(path))


def test_ids_equal_the_tokenizers_library_and_decode(codec):
    texts = [*ODD_TEXTS, "<|endoftext|>a<|endoftext|> b", "aaaaaaa bbbb", "it's we'll I'd"]
    expected = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))
    for text, ids in zip(texts, codec.encode(texts)):
        assert ids.tolist() == expected.encode(text or "", add_special_tokens=False).ids
        assert codec.decode(ids) == (text or "")


def test_lexicon_finds_its_words_only():
    words = {b"a": [1], b"ab": [2, 3], b"cab": [4], b"b": [5]}
    lexicon = bpe.Lexicon(bpe.compile_lexicon(words))
    for word, rank in zip([*words, b"c", b"", b"abc"], lexicon.ranks([*words, b"c", b"", b"abc"])):
        assert (lexicon.output(rank).tolist() if rank >= 0 else None) == words.get(word)


def test_licence_places_match_a_plain_search():
    texts = ["All Rights Reserved all rights reserved", "x CC-BY 4.0 by", "GNU General Public License, version 3", "cc", *ODD_TEXTS]
    scanner = licences.Scanner()
    for text in texts:
        words = licences.words_of(text)
        places = [
            (i, label)
            for phrase, label in licences.PHRASES.items()
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == [w.encode() for w in phrase.split()]
        ]
        assert sorted(scanner.scan(text).places) == sorted(places)


def test_interrupted_licence_notice_is_one_span():
    notice = dict((label, text) for label, text in licences.TEMPLATES if label == "bsd")["bsd"]
    words = notice.split()
    text = " ".join(["Before", *words[:9], "(see", "below)", *words[9:], "after"])
    [(label, first, last, covered)] = licences.Scanner().scan(text).spans
    assert (label, first, last, covered) == ("bsd", 1, len(licences.words_of(text)) - 2, 1.0)


def test_block_labels_of_the_training_pages_and_a_new_page():
    pages = html_text.labelled_pages()
    labeller = html_text.train(pages)
    for page in pages:
        assert labeller.label(page) == [block.main for block in page]
    page = (
        "<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><a href='/'>Home</a></nav>"
        "<article><h1>Tea &amp; cake</h1><p>First  line<br><p>Second &eacute; line.</article><footer>&copy; us</footer>"
    )
    assert html_text.main_text(page, labeller) == "Tea & cake\nFirst line\nSecond é line."
    for body in ("<body>", ""):
        open_head = page.replace("</head><body>", body)
        assert html_text.main_text(open_head, labeller) == html_text.main_text(page, labeller)
    assert html_text.main_text(None, labeller) == html_text.main_text("", labeller) == ""


def test_fingerprint_likeness_follows_jaccard():
    words = [f"w{i}" for i in range(400)]
    a, b = " ".join(words), " ".join(words[:300] + [f"v{i}" for i in range(100)])
    one, two, again = minhash.fingerprints([a, b, a])
    assert (one == again).all()
    assert abs((one == two).mean() - minhash.jaccard(a, b)) < 0.15
    assert len(minhash.fingerprints(ODD_TEXTS)) == len(ODD_TEXTS)


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_edit_distance_matches_the_full_table():
    random = np.random.default_rng(1)
    for _ in range(200):
        a, b = (random.integers(1, 5, random.integers(0, 12)).astype(np.uint64) for _ in range(2))
        most, true = int(random.integers(0, 10)), _edits(a.tolist(), b.tolist())
        assert order_minhash.edit_distance(a, b, most) == (true if true <= most else None)


def test_texts_with_a_fifth_of_their_words_changed_share_a_sketch():
    random = np.random.default_rng(9)
    for size, least in ((5, 1), (9, 1), (10, 0.9), (40, 0.95), (300, 0.97)):
        met = 0
        for _ in range(200):
            words = [f"w{i}" for i in random.integers(0, 10**6, size)]
            changed = list(words)
            for i in random.choice(size, size // 5, replace=False):
                changed[i] = "changed"
            one, two = order_minhash.order_sketches([" ".join(words), " ".join(changed)])
            assert order_minhash.similar(" ".join(words), " ".join(changed))
            met += bool(np.isin(one, two).any())
        assert met >= least * 200


def test_ngrams_end_at_each_character():
    grams = quality.ngrams(["ab", "", "c"])
    symbol = 1 << quality.SYMBOL_BITS
    assert grams.tolist() == [ord("a"), ord("a") * symbol + ord("b"), ord("c")]


def test_toxicity_is_learned_from_toxic_and_unlabelled_texts():
    # Made-up texts: insults are the word "grob" and its forms.
    random = np.random.default_rng(2)
    vocabulary = [f"word{i}x" for i in range(300)]
    plain = [" ".join(random.choice(vocabulary, 40)) for _ in range(900)]
    toxic = [t + " grobian grobly" for t in plain[:120]]
    model = toxicity.fit(toxicity._distinct_slots(toxic[:60]), toxicity._distinct_slots(plain[200:800] + toxic[60:100]), 0.06)
    assert (model.scores(toxic[100:]) > 0.7).all()
    assert (model.scores(plain[800:]) < 0.7).all()
    assert ((scores := model.scores(ODD_TEXTS)) >= 0).all() and (scores <= 1).all()


def test_insults_that_are_each_rare_are_learned():
    # Fifty made-up insults, each in a fiftieth of the toxic texts.
    random = np.random.default_rng(8)
    words = np.array([f"word{i:03d}x" for i in range(600)])
    plain = [" ".join(random.choice(words, 40)) for _ in range(3_000)]
    rude = [f"{a}{b}zot" for a in "bcdfghjklm" for b in ("ara", "elo", "iru", "omi", "une")]
    toxic = [text + " " + rude[i % 50] for i, text in enumerate(plain[:600])]
    model = toxicity.fit(toxicity._distinct_slots(toxic[:400]), toxicity._distinct_slots(plain[600:2_400] + toxic[400:500]), 0.05)
    assert (model.scores(toxic[500:]) > 0.7).mean() > 0.95
    assert (model.scores(plain[2_400:]) > 0.7).mean() < 0.02


def test_many_copies_of_a_toxic_text_teach_no_more_than_one():
    # Made-up texts: the insult is "grob"; "harmless" stands only in the copies of one toxic text.
    random = np.random.default_rng(6)
    vocabulary = [f"w{i}{'abcdefgh'[i % 8] * 3}" for i in range(400)]
    plain = [" ".join(random.choice(vocabulary, 60)) for _ in range(700)]
    toxic = [t + " grob" for t in plain[:60]]
    copies = [f"{toxic[0]} harmless {word}" for word in vocabulary[:40]]
    slots = toxicity._distinct_slots(toxic + copies)
    assert len(toxicity.without_copies(slots)) == 60
    model = toxicity.fit(slots, toxicity._distinct_slots(plain[60:600] + toxic[:40]), 0.08)
    assert (model.scores(toxic) > 0.7).all()
    assert (model.scores([t + " harmless" for t in plain[600:]]) < 0.7).all()
    assert len(toxicity.without_copies([np.array([], dtype=np.int64)] * 2)) == 2


def test_both_alignments_count_the_fewest_edits():
    random = np.random.default_rng(12)
    for _ in range(2_000):
        a, b = (random.integers(0, 4, random.integers(0, 12)).astype(np.uint64) for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        most = int(random.integers(0, 8))
        expected = row[-1] if row[-1] <= most else None
        assert order_minhash.edit_distance(a, b, most) == expected
        if abs(len(a) - len(b)) <= most:
            assert order_minhash._few_edits(a, b, most) == expected


#: Pages made up for the test, none of them in the training set, with the text a reader came for.
LAYOUTS = {
    "content beside a sidebar": (
        "<div id='content'><h1>Old mills</h1><p>Most of the mills on this river were built of oak.</p><p>Two still turn.</p></div>"
        "<div class='sidebar'><p>Read our other stories about the valley and its people.</p></div>",
        "Old mills\nMost of the mills on this river were built of oak.\nTwo still turn.",
    ),
    "plain divisions": (
        "<div>Rain fell all night and the road was gone by morning.</div><div>We walked.</div>",
        "Rain fell all night and the road was gone by morning.\nWe walked.",
    ),
    "form in the article": (
        "<article><h1>Chess</h1><p>White moves first.</p><form><label>Email</label><input><button>Send</button></form>"
        "<p>Black answers, and so it goes on.</p></article>",
        "Chess\nWhite moves first.\nBlack answers, and so it goes on.",
    ),
    "replies": (
        "<article><h1>Chess</h1><p>White moves first, as everybody knows.</p></article>"
        "<ol class='replies'><li>Not in my club.</li><li><p>I did not know that, thank you.</p></li></ol>",
        "Chess\nWhite moves first, as everybody knows.",
    ),
    "edits and drawings inside a paragraph": (
        "<article><h1>Tea</h1><p>Two <ins>big</ins> <del>small</del> spoons <svg><g><text>x</text></g></svg>of <script>1</script>leaves.</p></article>",
        "Tea\nTwo big small spoons of leaves.",
    ),
    "site title and aside": (
        "<header><h2>Garden Post</h2></header><main><h2>Leeks</h2><p>Plant them deep.</p></main>"
        "<aside><h3>Tools</h3><p>Spades and forks for every soil, made to last.</p></aside>",
        "Leeks\nPlant them deep.",
    ),
}


@pytest.fixture(scope="module")
def labeller():
    return html_text.train(html_text.labelled_pages())


@pytest.mark.parametrize("layout", LAYOUTS)
def test_main_text_of_common_layouts(labeller, layout):
    body, text = LAYOUTS[layout]
    assert html_text.main_text(f"<html><body>{body}</body></html>", labeller) == text


def test_unreadable_arguments_are_reported_as_valid_json():
    deep = "[" * 100_000 + "]" * 100_000
    for arguments in (deep, '{"n":1e999}', '{"n":NaN}', "{", "\ud800"):
        problem, shown = tool_calls.checked("f", arguments, {"f": {}})
        assert problem.startswith("arguments: ")
        assert isinstance(json.loads(shown), str)
    assert tool_calls.checked("f", '{"b":1, "a":2}', {"f": {}}) == (None, '{"a":2,"b":1}')


def test_the_planned_size_of_a_long_chain_stays_small(spark):
    links = spark.range(1, 300).select(F.col("id").alias("node"), (F.col("id") - 1).alias("root"))
    ends = near_texts.chain_ends(links)
    assert ends.where("root != 0").isEmpty() and ends.count() == 299
    assert ends._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1 << 64
