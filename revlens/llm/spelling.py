"""Spelling variants: words one edit apart, each led to its most frequent form.

Of two words one edit apart, the longer (or either, if equally long) contributes
two disjoint chunks, its halves.  The edit lies in one of them, so the other stands
unchanged in the second word, shifted by at most the one place that their lengths
differ.  Half a word is shared by many others, so the half with the edit is cut
again and the quarter that the edit left alone joins the key; this loses no pair.
The second word contributes its grams at the places where such chunks can lie.
Words that share a key are compared; the join emits only pairs one edit apart.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.near_texts import chain_ends
from revlens.sources.workspace import checkpointed

MIN_CHARS = 5
MIN_COUNT = 3
#: A form must be so many times as frequent as the word that is led to it.
FORM_RATIO = 2
#: One in so many words of a document gets a slip, see ``with_slips``.
SLIP_EVERY = 97
#: Different words that a task counts before it passes the counts on.
COUNTED_WORDS = 500_000

#: Latin-1 bytes: A-Z in lower case, other letters as they are, all else a space.
_LETTERS = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0xC0 else 0x20 for b in range(256)
)


def letter_runs(text: str) -> list[bytes]:
    """Runs of letters up to U+00FF as UTF-8, with A-Z in lower case."""
    # Characters beyond Latin-1 become question marks, which are no letters.
    return text.encode("latin-1", "replace").translate(_LETTERS).decode("latin-1").encode().split()


def with_slips(doc_id: int | None, counts: Counter) -> Iterator[tuple[bytes, int]]:
    """(word, occurrences) of a document, where a hash leaves one character out of some words.

    A word is changed if the CRC-32 of ``<doc_id>:<word>`` is divisible by
    ``SLIP_EVERY``; the hash also picks the character.
    """
    seed = zlib.crc32(b"" if doc_id is None else str(doc_id).encode())
    seed = zlib.crc32(b":", seed)
    for word, n in counts.items():
        if len(word) >= MIN_CHARS:
            h = zlib.crc32(word, seed)
            if h % SLIP_EVERY == 0:
                shown = word.decode()
                at = h % len(shown)
                word = (shown[:at] + shown[at + 1 :]).encode()
            yield word, n


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n``: words of at least ``MIN_CHARS`` characters that occur ``MIN_COUNT`` times in all ``docs``, slips included.

    Null texts have no words.  Every row counts, also those that repeat an id.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()

        def flushed() -> pa.RecordBatch:
            words = pa.array(list(total.keys()), pa.binary()).cast(pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(list(total.values()), pa.int64())], names=["word", "n"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for word, n in with_slips(doc_id, Counter(letter_runs(text))):
                    total[word] += n
                if len(total) > COUNTED_WORDS:
                    yield flushed()
                    total.clear()
        yield flushed()

    texts = docs.where("text is not null").select("doc_id", "text")
    counts = texts.mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where((F.char_length("word") >= MIN_CHARS) & (F.col("n") >= MIN_COUNT))


def _keys(word: Column, length: Column, longer: Column) -> Column:
    """Four keys of ``word`` as the partner of a word of ``longer`` characters: all but one quarter.

    A quarter is left out by taking what lies before and behind it, counted
    from either end of the word.
    """
    half = F.floor(longer / 2)
    cuts = [F.lit(0), F.floor(half / 2), half, half + F.floor((longer - half) / 2), longer]
    keys = []
    for i, (start, stop) in enumerate(zip(cuts, cuts[1:])):
        head = F.substring(word, F.lit(1), start.cast("int"))
        behind = (longer - stop).cast("int")
        tail = F.substring(word, length - behind + 1, behind)
        keys.append(F.xxhash64(F.lit(i), longer.cast("int"), head, tail))
    return F.array(*keys)


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, other, other_n``: every two of the different ``words`` one edit apart, in both directions."""
    length = F.char_length("word")
    own = words.select("word", "n", length.alias("length"), F.explode(_keys(F.col("word"), length, length)).alias("key"))
    below = words.select("word", "n", F.explode(_keys(F.col("word"), length, length + 1)).alias("key"))
    left = own.select("key", "length", "word", "n")
    same = own.toDF("other", "other_n", "other_length", "key")
    shorter = below.toDF("other", "other_n", "key").withColumn("other_length", F.lit(None).cast("int"))
    right = same.union(shorter.select(*same.columns))
    one_edit = F.levenshtein("word", "other", 1) == 1
    once = F.col("other_length").isNull() | (F.col("word") < F.col("other"))
    found = left.join(right, (left["key"] == right["key"]) & once & one_edit)
    # Doubled letters can make two words share two keys.
    pairs = checkpointed(found.select("word", "n", "other", "other_n").distinct())
    return pairs.union(pairs.select("other", "other_n", "word", "n"))


def spelling_forms(words: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for counted words (``word``, ``n``; each word once).

    ``form`` is the most frequent word one edit away (of equals the first in
    code-point order), if at least ``FORM_RATIO`` times as frequent; else null.
    ``root`` is where the chain of forms ends, the word itself if it has none.
    """
    words = checkpointed(words)
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("order"), "other")).alias("best")
    )
    led = words.join(best, "word", "left").withColumn("form_n", -F.col("best.order"))
    is_form = F.col("form_n") >= FORM_RATIO * F.col("n")
    formed = checkpointed(
        led.select(
            "word",
            F.when(is_form, F.col("best.other")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, F.col("form_n")).alias("form_n"),
        )
    )
    roots = chain_ends(formed.where("form is not null").select(F.col("word").alias("node"), F.col("form").alias("root")))
    return formed.join(roots.withColumnRenamed("node", "word"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
