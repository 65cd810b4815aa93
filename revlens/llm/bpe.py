"""Byte-level BPE encoding and decoding with a minimal acyclic transducer.

The words that the vocabulary spells as one entry are the frequent ones.  They
are compiled into a minimal acyclic automaton whose equal suffixes share states
and whose transitions carry counts, so the path of a word adds up to its rank
and the rank leads to its token ids.  The automaton is a few flat arrays in one
file, which Spark hands to every executor and each Python worker memory-maps.
All other words are merged pair by pair in the order of the merge ranks, so the
ids equal those of the tokenizer that the vocabulary file describes.
"""

from __future__ import annotations

import hashlib
import json
import os
import tempfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY_FILE = "byte_bpe_50k.json"
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words a Python worker remembers between batches; when full it starts afresh.
REMEMBERED_WORDS = 600_000
#: Words of several texts that are looked up together.
CHUNK_WORDS = 100_000
#: Texts whose ids a Python worker returns at once.
SLICE_TEXTS = 256


def default_vocabulary() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = (b for b in range(256) if b not in shown)
    symbols = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(others)}
    return [symbols[b] for b in range(256)]


class Merger:
    """Merges the bytes of many words at once, each word's lowest rank first."""

    def __init__(self, spec: dict):
        self.to_symbols = byte_symbols()
        self.ids: dict[str, int] = spec["model"]["vocab"]
        self.of_byte = np.array([self.ids[s] for s in self.to_symbols], dtype=np.int64)
        self.size = len(self.ids)
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        keys = np.array([self.ids[a] * self.size + self.ids[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = np.append(keys[order], -1), np.append(order, 0)
        merged = np.array([self.ids[a + b] for a, b in pairs], dtype=np.int64)
        self.merged = np.append(merged[order], 0)

    def encode(self, words: list[bytes]) -> list[np.ndarray]:
        """Token ids of each word."""
        out: list[np.ndarray] = [np.array([], dtype=np.int64)] * len(words)
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        token = self.of_byte[np.frombuffer(b"".join(words), dtype=np.uint8)]
        word = np.repeat(np.arange(len(words)), lengths)
        never = len(self.ranks)
        while len(token):
            together = np.append(word[1:] == word[:-1], False)
            key = np.where(together, token * self.size + np.append(token[1:], 0), -2)
            at = np.searchsorted(self.keys[:-1], key)
            rank = np.where(self.keys[at] == key, self.ranks[at], never)
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(starts, len(word)))
            best = np.minimum.reduceat(rank, starts)
            done = best == never
            for i in np.flatnonzero(done):
                out[word[starts[i]]] = token[starts[i] : starts[i] + sizes[i]]
            chosen = (rank == np.repeat(best, sizes)) & (rank < never)
            # Pairs of one repeated token overlap: take every second of a run.
            spot = np.flatnonzero(chosen)
            first = np.append(True, np.diff(spot) != 1)[: len(spot)]
            run = np.arange(len(spot)) - np.maximum.accumulate(np.where(first, np.arange(len(spot)), 0))
            spot = spot[run % 2 == 0]
            token[spot] = self.merged[at[spot]]
            keep = ~np.repeat(done, sizes)
            keep[spot + 1] = False
            token, word = token[keep], word[keep]
        return out


def compile_lexicon(words: dict[bytes, list[int]]) -> dict[str, np.ndarray]:
    """Minimal acyclic transducer of ``words`` as flat arrays.

    States are built from sorted words; a finished state is replaced by an
    equal one if there is any, which shares suffixes.  ``skipped`` holds for a
    transition how many words sort before the ones below it, so the sum over a
    path, plus the final states passed, is the word's rank.
    """
    register: dict[tuple, int] = {}
    states: list[tuple[bool, tuple]] = []

    def settle(node: list) -> int:
        key = (node[0], tuple((byte, child) for byte, child in node[1]))
        if key not in register:
            register[key] = len(states)
            states.append(key)
        return register[key]

    ordered = sorted(words)
    path: list[list] = [[False, []]]
    previous = b""

    def close(depth: int) -> None:
        while len(path) - 1 > depth:
            child = settle(path.pop())
            path[-1][1][-1] = (path[-1][1][-1][0], child)

    for word in ordered:
        common = len(os.path.commonprefix([previous, word]))
        close(common)
        for byte in word[common:]:
            path[-1][1].append((byte, -1))
            path.append([False, []])
        path[-1][0] = True
        previous = word
    close(0)
    root = settle(path[0])

    below = np.zeros(len(states), dtype=np.int32)
    arcs = np.cumsum([0] + [len(s[1]) for s in states])
    labels = np.zeros(arcs[-1], dtype=np.int64)
    targets = np.zeros(arcs[-1], dtype=np.int32)
    skipped = np.zeros(arcs[-1], dtype=np.int32)
    for i, (final, out) in enumerate(states):  # children always come first
        count = int(final)
        for k, (byte, child) in enumerate(out, arcs[i]):
            labels[k], targets[k], skipped[k] = i * 256 + byte, child, count
            count += below[child]
        below[i] = count
    outputs = [words[w] for w in ordered]
    return {
        "root": np.array([root]),
        "final": np.array([s[0] for s in states]),
        "labels": labels,
        "targets": targets,
        "skipped": skipped,
        "output_bounds": np.cumsum([0] + [len(o) for o in outputs]),
        "outputs": np.array([i for o in outputs for i in o], dtype=np.int32),
    }


class Lexicon:
    """Looks words up in the transducer, many at once."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.__dict__.update(arrays)

    def ranks(self, words: list[bytes]) -> np.ndarray:
        """Rank of each word in the lexicon, -1 where it is not one."""
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        begins = np.cumsum(lengths) - lengths
        state = np.full(len(words), self.root[0], dtype=np.int64)
        rank = np.zeros(len(words), dtype=np.int64)
        live = np.flatnonzero(lengths) if len(self.labels) else np.array([], dtype=np.int64)
        rank[lengths == 0] = -1
        if not len(self.labels):
            rank[:] = -1
        depth = 0
        while len(live):
            wanted = state[live] * 256 + data[begins[live] + depth]
            arc = np.minimum(np.searchsorted(self.labels, wanted), len(self.labels) - 1)
            found = self.labels[arc] == wanted
            rank[live[~found]] = -1
            live, arc = live[found], arc[found]
            rank[live] += self.skipped[arc]
            state[live] = self.targets[arc]
            depth += 1
            done = lengths[live] == depth
            ended = live[done]
            rank[ended[~self.final[state[ended]]]] = -1
            live = live[~done]
        return rank

    def output(self, rank: int) -> np.ndarray:
        return self.outputs[self.output_bounds[rank] : self.output_bounds[rank + 1]]


def flat_lexicon(vocabulary: str) -> np.ndarray:
    """Compile the whole words of a vocabulary into one flat array."""
    spec = json.loads(open(vocabulary, encoding="utf-8").read())
    merger = Merger(spec)
    as_byte = {s: b for b, s in enumerate(merger.to_symbols)}
    pattern = regex.compile(WORD_PATTERN)
    special = {t["content"] for t in spec.get("added_tokens", [])}
    words = {}
    for entry in merger.ids:
        if entry in special:
            continue
        word = bytes(as_byte[c] for c in entry)
        shown = word.decode("utf-8", "replace")
        if "�" not in shown and pattern.fullmatch(shown):
            words[word] = []
    for word, ids in zip(words, merger.encode(list(words))):
        words[word] = ids.tolist()
    arrays = {k: np.ascontiguousarray(v, dtype=np.int64) for k, v in compile_lexicon(words).items()}
    names = sorted(arrays)
    head = np.array([len(arrays[n]) for n in names], dtype=np.int64)
    return np.concatenate([head, *(arrays[n] for n in names)])


LEXICON_ARRAYS = ("final", "labels", "output_bounds", "outputs", "root", "skipped", "targets")


def read_lexicon(path: str) -> Lexicon:
    """Memory-map a saved ``flat_lexicon``."""
    flat = np.load(path, mmap_mode="r")
    n = len(LEXICON_ARRAYS)
    ends = n + np.cumsum(flat[:n])
    arrays = {k: flat[e - s : e] for k, s, e in zip(LEXICON_ARRAYS, flat[:n], ends)}
    arrays["final"] = arrays["final"].astype(bool)
    return Lexicon(arrays)


class Codec:
    """Encodes and decodes texts; one per Python worker."""

    def __init__(self, vocabulary: str, lexicon: Lexicon):
        spec = json.loads(open(vocabulary, encoding="utf-8").read())
        self.merger, self.lexicon = Merger(spec), lexicon
        self.pattern = regex.compile(WORD_PATTERN)
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        as_byte = {s: b for b, s in enumerate(self.merger.to_symbols)}
        size = max([*self.merger.ids.values(), *self.special.values()]) + 1
        pieces = [b""] * size
        for entry, i in self.merger.ids.items():
            pieces[i] = bytes(as_byte[c] for c in entry) if all(c in as_byte for c in entry) else entry.encode()
        for entry, i in self.special.items():
            pieces[i] = entry.encode()
        self.pieces = pieces
        self.forget()

    def forget(self) -> None:
        self.index: dict[str, int] = {}
        self.starts = np.zeros(1 << 16, dtype=np.int64)
        self.lengths = np.zeros(1 << 16, dtype=np.int64)
        self.ids = np.zeros(1 << 18, dtype=np.int32)
        self.used = 0

    def learn(self, words: list[str]) -> None:
        """Find the ids of words not met before: in the lexicon, else by merging."""
        data = [w.encode("utf-8", "surrogatepass") for w in words]
        ranks = self.lexicon.ranks(data)
        unseen = np.flatnonzero(ranks < 0)
        found = [self.lexicon.output(r) if r >= 0 else None for r in ranks.tolist()]
        for i, ids in zip(unseen.tolist(), self.merger.encode([data[i] for i in unseen])):
            found[i] = ids
        self._remember(words, found)

    def _remember(self, words: list[str], found: list[np.ndarray]) -> None:
        first, lengths = len(self.index), np.array([len(x) for x in found], dtype=np.int64)
        flat = np.concatenate(found)
        while first + len(words) > len(self.starts):
            self.starts, self.lengths = (np.append(x, np.zeros_like(x)) for x in (self.starts, self.lengths))
        while self.used + len(flat) > len(self.ids):
            self.ids = np.append(self.ids, np.zeros_like(self.ids))
        rows = slice(first, first + len(words))
        self.starts[rows] = self.used + np.cumsum(lengths) - lengths
        self.lengths[rows] = lengths
        self.ids[self.used : self.used + len(flat)] = flat
        self.used += len(flat)
        self.index.update(zip(words, range(first, first + len(words))))

    def _words(self, text: str) -> list[str]:
        if self.special_pattern is None or not self.special_pattern.search(text):
            return self.pattern.findall(text)
        words, at = [], 0
        for m in self.special_pattern.finditer(text):
            words += self.pattern.findall(text[at : m.start()])
            token = "\0" + m[0]  # no word of the pattern looks like this one
            if token not in self.index:
                self._remember([token], [np.array([self.special[m[0]]])])
            words.append(token)
            at = m.end()
        return words + self.pattern.findall(text[at:])

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each whole text; a null text has none."""
        out: list[np.ndarray] = []
        part: list[list[str]] = []
        size = 0
        for i, text in enumerate(texts):
            if len(self.index) > REMEMBERED_WORDS and not part:
                self.forget()
            part.append(self._words(text or ""))
            size += len(part[-1])
            if size >= CHUNK_WORDS or i == len(texts) - 1:
                out += self._ids(part)
                part, size = [], 0
        return out

    def _ids(self, texts: list[list[str]]) -> list[np.ndarray]:
        index = self.index
        new = {w for words in texts for w in words if w not in index}
        if new:
            self.learn(list(new))
        out = []
        for words in texts:
            at = np.fromiter(map(index.__getitem__, words), dtype=np.int64, count=len(words))
            lengths = self.lengths[at]
            ends = np.cumsum(lengths)
            shift = np.repeat(self.starts[at] - ends + lengths, lengths)
            out.append(self.ids[shift + np.arange(len(shift))])
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; bytes that are no UTF-8 become replacement characters."""
        pieces = self.pieces
        return b"".join([pieces[i] for i in ids.tolist()]).decode("utf-8", "replace")


_codecs: dict[tuple[str, str], Codec] = {}


def worker_codec(vocabulary: str, lexicon_file: str) -> Codec:
    """The codec of this Python worker, made on first use."""
    key = (vocabulary, lexicon_file)
    if key not in _codecs:
        _codecs[key] = Codec(vocabulary, read_lexicon(SparkFiles.get(lexicon_file)))
    return _codecs[key]


def share_lexicon(spark: SparkSession, vocabulary: str) -> str:
    """Compile the lexicon in a task and let Spark copy it to each executor; returns its name.

    Its size, about 2 MB, follows the vocabulary and not the data.
    """
    stamp = hashlib.sha256(open(vocabulary, "rb").read()).hexdigest()[:16]
    name = f"lexicon-{stamp}.npy"
    if not any(f.endswith(name) for f in spark.sparkContext.listFiles):
        path = os.path.join(os.path.realpath(tempfile.mkdtemp()), name)
        compiled = spark.range(1).repartition(1).mapInPandas(
            lambda _: iter([pd.DataFrame({"lexicon": [flat_lexicon(vocabulary).tobytes()]})]), "lexicon binary"
        )
        np.save(path, np.frombuffer(compiled.first()["lexicon"], dtype=np.int64))
        spark.sparkContext.addFile(path)
    return name


def _slices(batches: Iterator[pd.Series]) -> Iterator[list[str | None]]:
    """Texts a few at a time, so that a worker never holds the ids of a whole Arrow batch."""
    for batch in batches:
        for start in range(0, len(batch), SLICE_TEXTS):
            yield batch.iloc[start : start + SLICE_TEXTS].tolist()


def encoded(docs: DataFrame, vocabulary: str | None = None, text: str = "text") -> DataFrame:
    """``docs`` with ``ids``, the token ids of each whole text (none for a null or empty one)."""
    vocabulary = vocabulary or default_vocabulary()
    lexicon = share_lexicon(docs.sparkSession, vocabulary)

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = worker_codec(vocabulary, lexicon)
        for part in _slices(batches):
            yield pd.Series(codec.encode(part), dtype=object)

    return docs.withColumn("ids", ids(F.col(text)))


def round_trip(docs: DataFrame, vocabulary: str | None = None, text: str = "text") -> DataFrame:
    """``docs`` with ``ids`` as in ``encoded`` and ``decoded``, the text made from those ids."""
    vocabulary = vocabulary or default_vocabulary()
    lexicon = share_lexicon(docs.sparkSession, vocabulary)

    @F.pandas_udf("ids array<int>, decoded string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = worker_codec(vocabulary, lexicon)
        for part in _slices(batches):
            ids = codec.encode(part)
            yield pd.DataFrame({"ids": ids, "decoded": [codec.decode(x) for x in ids]})

    return docs.withColumn("both", both(F.col(text))).select(*docs.columns, "both.*")


def decoded(tokens: DataFrame, vocabulary: str | None = None, ids: str = "ids") -> DataFrame:
    """``tokens`` with ``decoded``, the text of each row's ids (empty for null)."""
    vocabulary = vocabulary or default_vocabulary()
    lexicon = share_lexicon(tokens.sparkSession, vocabulary)

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = worker_codec(vocabulary, lexicon)
        for batch in batches:
            yield pd.Series(["" if x is None else codec.decode(x) for x in batch], dtype=object)

    return tokens.withColumn("decoded", texts(F.col(ids)))


def token_digests(tokens: DataFrame) -> DataFrame:
    """Add ``n_tokens`` and SHA-256 digests of the ids and of the decoded text."""
    joined = F.array_join(F.col("ids").cast("array<string>"), ",")
    return tokens.select(
        "*",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(joined.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
