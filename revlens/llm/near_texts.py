"""Classes of similar texts, for any sketch that similar texts are likely to share.

Equal texts are one.  Different texts with an equal sketch are candidates, a test
on both whole texts decides, and linked texts form a class.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.words import CHUNK_BYTES
from revlens.operators.graph import connected_components
from revlens.operators.joins import lookup_join
from revlens.sources.workspace import stored

#: Sketches of whole texts, an array of 64-bit hashes for each.
Sketcher = Callable[[list[str]], list[np.ndarray]]
#: Hashes of the parts that a test compares, for all texts in a row, and where each text's begin.
Parts = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]
#: How many parts two similar texts of given sizes can have that the other lacks, both counted.
Apart = Callable[[np.ndarray, np.ndarray], np.ndarray]
#: Whether two whole texts are similar.
Test = Callable[[str, str], bool]
#: Tables up to this size are broadcast; the driver holds several at once.
LOOKUP_BYTES = 1 << 20
#: Bits that tell which rows may find a partner in a join; they are broadcast, 64 a row.
BITMAP_BITS = 1 << 23
#: Texts that a Python worker sketches at once.
SLICE_TEXTS = 1_000
#: Parts are counted in so many bins of a byte to rule out pairs without their texts; few bins would look alike for long texts.
BINS = 2048
#: Texts of a sketch that are compared all with all in one place; more are dealt over several.
CELL_TEXTS = 500
#: From this many texts of a sketch on, all first meet the one with the most similar texts.
MANY_TEXTS = 32
#: Pairs of one text that are tested in one place; those of a text with more are dealt over several.
TESTS_TOGETHER = 64


def _outlines(texts: list[str], parts: Parts) -> list[bytes]:
    """The number of each text's parts, then their counts in ``BINS`` bins, up to 255.

    A few texts at a time, as their hashes take up much room.
    """
    out, first, size = [], 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size < CHUNK_BYTES and i < len(texts) - 1:
            continue
        hashes, bounds = parts(texts[first : i + 1])
        place = np.repeat(np.arange(i + 1 - first), np.diff(bounds)) * BINS + (hashes % np.uint64(BINS)).astype(np.int64)
        counts = np.minimum(np.bincount(place, minlength=(i + 1 - first) * BINS), 255).astype(np.uint8).reshape(-1, BINS)
        out += [n.tobytes() + row.tobytes() for n, row in zip(np.diff(bounds).astype(np.int32), counts)]
        first, size = i + 1, 0
    return out


def _sizes_and_bins(outlines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    rows = np.frombuffer(b"".join(outlines), dtype=np.uint8).reshape(-1, 4 + BINS)
    return np.ascontiguousarray(rows[:, :4]).view(np.int32)[:, 0], rows[:, 4:].astype(np.int16)


def _that_may_match(rows: DataFrame, others: DataFrame, on: list[str]) -> DataFrame:
    """``rows`` without most of those whose columns ``on`` do not occur in ``others``.

    A bitmap of hashes decides where the rows lie, so a join that follows sends few
    rows in vain.  It never drops a row that occurs.
    """
    place = F.pmod(F.xxhash64(*on), F.lit(BITMAP_BITS))
    word, bit = F.shiftright(place, 6), F.pmod(place, F.lit(64)).cast("int")
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    bitmap = others.groupBy(word.alias("bitmap_word")).agg(F.bit_or(one).alias("bitmap"))
    return rows.join(F.broadcast(bitmap), (word == F.col("bitmap_word")) & (F.getbit("bitmap", bit) == 1), "left_semi")


#: Two hashes of a document's text and id, which lead from a text's row to the text.
KEYS = ["key", "other_key"]


def _keyed(docs: DataFrame) -> DataFrame:
    """``key, other_key, text_key, doc_id, text`` with null texts as empty ones."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.md5(text.cast("binary")).alias("text_key"), "doc_id", text.alias("text"))
    return rows.select(F.xxhash64("text_key", "doc_id").alias("key"), F.xxhash64("doc_id", "text_key").alias("other_key"), "*")


def _without_repeats(keyed: DataFrame) -> DataFrame:
    """``keyed`` with rows that agree in id and text reduced to one."""
    repeated = keyed.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").drop("rows")
    if repeated.isEmpty():
        return keyed
    once = lookup_join(keyed, repeated, KEYS, "left_semi", LOOKUP_BYTES).dropDuplicates(KEYS)
    return lookup_join(keyed, repeated, KEYS, "left_anti", LOOKUP_BYTES).union(once)


def _distinct_texts(keyed: DataFrame, sketcher: Sketcher, parts: Parts) -> DataFrame:
    """``node, text_key, key, other_key, doc_id, sketches, outline``: one row per different text, with its smallest id."""

    @F.pandas_udf("sketches array<long>, outline binary")
    def described(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), SLICE_TEXTS):
                texts = batch.iloc[first : first + SLICE_TEXTS].tolist()
                yield pd.DataFrame({"sketches": sketcher(texts), "outline": _outlines(texts, parts)})

    order = F.struct(F.col("doc_id").isNull(), "doc_id")
    texts = keyed.select(*KEYS, "text_key", "doc_id", described("text").alias("made")).groupBy("text_key").agg(
        F.min_by(F.struct(*KEYS, "doc_id"), order).alias("row"), F.first("made").alias("made")
    )
    return stored(texts.select(F.monotonically_increasing_id().alias("node"), "text_key", "row.*", "made.*"))


def _shared_sketches(texts: DataFrame) -> DataFrame:
    """``node, sketch``: the sketches that a text shares with others."""
    entries = texts.select("node", F.explode("sketches").alias("sketch"))
    repeated = stored(entries.groupBy("sketch").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").select("sketch"))
    return stored(_that_may_match(entries, repeated, ["sketch"]).join(repeated, "sketch", "left_semi").select("node", "sketch"))


def _candidates(shared: DataFrame) -> DataFrame:
    """``a, b, shared``: each text with one other text of every sketch it shares.

    The texts of a sketch all meet the first of them in one random order of all texts.
    So texts that share many sketches mostly meet the same few, and the pairs of a large
    group of near copies stay few.
    """
    heads = shared.groupBy("sketch").agg(F.min_by("node", F.struct(F.xxhash64("node"), "node")).alias("b"))
    met = lookup_join(shared, heads, "sketch", max_bytes=LOOKUP_BYTES).where("node != b")
    ends = met.select(F.greatest("node", "b").alias("a"), F.least("node", "b").alias("b"))
    return stored(ends.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared")))


def _divided(shared: DataFrame, classes: DataFrame) -> DataFrame:
    """``node, class, sketch, texts``: the sketches that more than two texts of different classes share.

    The texts of a smaller one are a pair that has been compared.
    """
    entries = shared.join(classes, "node").select("node", "class", "sketch")
    ends = entries.groupBy("sketch").agg(
        F.min("class").alias("low"), F.max("class").alias("high"), F.count(F.lit(1)).alias("texts")
    )
    return stored(lookup_join(entries, ends.where("low < high and texts > 2").select("sketch", "texts"), "sketch", max_bytes=LOOKUP_BYTES))


def _with_text(rows: DataFrame, keyed: DataFrame, name: str) -> DataFrame:
    """``rows`` with the text that their ``KEYS`` lead to in place of these."""
    texts = keyed.select(*KEYS, F.col("text").alias(name))
    return _that_may_match(texts, rows, KEYS).join(rows, KEYS).drop(*KEYS)


def _with_best_linked(divided: DataFrame, links: DataFrame) -> DataFrame:
    """``a, b``: each text of a large sketch with the one there that most texts are linked to."""
    degrees = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("links"))
    large = lookup_join(divided.where(F.col("texts") >= MANY_TEXTS), degrees, "node", "left", LOOKUP_BYTES)
    rank = F.struct(F.coalesce("links", F.lit(0)), "node")
    heads = stored(large.groupBy("sketch").agg(F.max_by(F.struct("node", "class"), rank).alias("head")))
    met = lookup_join(large, heads, "sketch", max_bytes=LOOKUP_BYTES).where("class != head.class")
    return met.select(F.greatest("node", "head.node").alias("a"), F.least("node", "head.node").alias("b")).distinct()


def _all_between(divided: DataFrame, texts: DataFrame, apart: Apart) -> DataFrame:
    """``a, b``: all texts of different classes that meet in ``divided`` and may be similar.

    The outlines of two texts differ by no more than their parts do, so only
    pairs that cannot pass the test are left out.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch.column(0)
            members, bounds = cells.flatten(), np.concatenate([[0], np.cumsum(cells.value_lengths().to_numpy())])
            nodes, classes = members.field("node").to_numpy(), members.field("class").to_numpy()
            outlines = members.field("bins")
            found = [np.empty((2, 0), dtype=np.int64)]
            for first, stop in zip(bounds[:-1], bounds[1:]):
                sizes, bins = _sizes_and_bins(outlines[first:stop].to_pylist())
                node, own_class = nodes[first:stop], classes[first:stop]
                for i in range(stop - first - 1):
                    others = i + 1 + np.flatnonzero(own_class[i + 1 :] != own_class[i])
                    bound = apart(sizes[others], sizes[i])
                    fit = np.abs(sizes[others] - sizes[i]) <= bound
                    others, bound = others[fit], bound[fit]
                    others = node[others[np.abs(bins[others] - bins[i]).sum(axis=1) <= bound]]
                    found.append(np.stack([np.maximum(others, node[i]), np.minimum(others, node[i])]))
            a, b = np.unique(np.concatenate(found, axis=1), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    # The texts of most sketches fit in one cell.  Of a larger sketch, texts of one class need no comparison: those of the
    # largest class are dealt over cells, each to one, and only the others are copied to all of these; every two parts of
    # the others meet in a cell too.
    counts = divided.groupBy("sketch", "class").agg(F.count(F.lit(1)).alias("same"))
    largest = stored(
        counts.groupBy("sketch").agg(F.max_by("class", F.struct("same", "class")).alias("main"), F.max("same").alias("main_texts"))
    )
    placed = lookup_join(divided, largest, "sketch", max_bytes=LOOKUP_BYTES)
    main_cells, other_cells = (
        F.ceil(n / CELL_TEXTS).cast("int") for n in (F.col("main_texts"), F.greatest(F.col("texts") - F.col("main_texts"), F.lit(1)))
    )
    none = F.lit(-1)
    main = F.array(F.struct(F.pmod(F.xxhash64("node"), main_cells).cast("int").alias("low"), none.alias("high")))
    part = F.pmod(F.xxhash64("node"), other_cells).cast("int")
    to_main = F.transform(F.sequence(F.lit(0), main_cells - 1), lambda cell: F.struct(cell.alias("low"), none.alias("high")))
    to_others = F.transform(
        F.sequence(F.lit(0), other_cells - 1), lambda cell: F.struct(F.least(part, cell).alias("low"), F.greatest(part, cell).alias("high"))
    )
    only = F.array(F.struct(F.lit(0).alias("low"), none.alias("high")))
    cells = (
        F.when(F.col("texts") <= CELL_TEXTS, only)
        .when(F.col("class") == F.col("main"), main)
        .otherwise(F.concat(to_main, to_others))
    )
    outlines = texts.select("node", F.col("outline").alias("bins"))
    dealt = placed.select("sketch", "node", "class", F.explode(cells).alias("cell")).join(outlines, "node")
    members = dealt.groupBy("sketch", "cell").agg(F.collect_list(F.struct("node", "class", "bins")).alias("texts"))
    return members.select("texts").mapInArrow(pairs, "a long, b long").distinct()


def _possible(pairs: DataFrame, texts: DataFrame, apart: Apart) -> DataFrame:
    """The ``pairs`` whose outlines do not rule out that the texts are similar."""

    @F.pandas_udf("boolean")
    def near(one: pd.Series, two: pd.Series) -> pd.Series:
        (size, bins), (other_size, other_bins) = _sizes_and_bins(one.tolist()), _sizes_and_bins(two.tolist())
        return pd.Series(np.abs(bins - other_bins).sum(axis=1) <= apart(size, other_size))

    outlined = pairs
    for end in ("a", "b"):
        outlines = texts.select(F.col("node").alias(end), F.col("outline").alias(f"outline_{end}"))
        outlined = outlined.join(_that_may_match(outlines, pairs, [end]), end)
    return outlined.where(near("outline_a", "outline_b")).select(*pairs.columns)


def _dealt(pairs: DataFrame) -> DataFrame:
    """``pairs`` with a ``part`` for each: the pairs of a text ``b`` that has many fall into several."""
    parts = F.ceil(F.count(F.lit(1)) / TESTS_TOGETHER).alias("parts")
    busy = pairs.groupBy("b").agg(parts).where("parts > 1")
    part = F.pmod(F.xxhash64("a"), F.coalesce("parts", F.lit(1)))
    return lookup_join(pairs, busy, "b", "left", LOOKUP_BYTES).select("a", "b", part.alias("part"))


def _verified(pairs: DataFrame, keyed: DataFrame, texts: DataFrame, test: Test) -> DataFrame:
    """The pairs of nodes ``a`` and ``b`` whose texts pass the test."""

    @F.pandas_udf("boolean")
    def passed(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([test(x, y) for x, y in zip(a, b)], dtype=bool)

    named = texts.select("node", *KEYS)
    pairs = stored(_dealt(stored(pairs.select("a", "b"))))
    # One text of each pair is sent to the other, which crosses the network once for all its pairs of a part.
    one = _with_text(pairs.join(named.withColumnRenamed("node", "a"), "a"), keyed, "text_a")
    two = _with_text(pairs.select("b", "part").distinct().join(named.withColumnRenamed("node", "b"), "b"), keyed, "text_b")
    # The tests take most of the time, so they run where the parts are dealt to, not where the texts happen to lie.
    return stored(one.join(two.hint("merge"), ["b", "part"]).where(passed("text_a", "text_b")).select("a", "b"))


def chain_ends(links: DataFrame) -> DataFrame:
    """``node, root``: where the chain that starts with each node's link ends.

    ``links`` gives every ``node`` one other node as its ``root``, without cycles.
    Each step replaces it by that node's own root, so a chain halves with every step.
    """
    while True:
        following = links.select(F.col("node").alias("root"), F.col("root").alias("next"))
        steps = links.join(following, "root", "left")
        stepped = stored(
            steps.select("node", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        )
        links = stepped.drop("moved")
        if not stepped.agg(F.max("moved")).first()[0]:
            return links


def _merged(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``node, class`` after the ``links`` between texts ``a`` and ``b`` have joined their classes."""
    if links.isEmpty():
        return classes
    bridges = links.select("a", "b")
    for end in ("a", "b"):
        bridges = bridges.join(classes.toDF(end, f"class_{end}"), end)
    bridges = stored(bridges.select(F.col("class_a").alias("src"), F.col("class_b").alias("dst")).distinct())
    if bridges.isEmpty():
        return classes
    joined = connected_components(bridges).select(F.col("node").alias("class"), "component")
    return stored(
        lookup_join(classes, joined, "class", "left", LOOKUP_BYTES).select("node", F.coalesce("component", "class").alias("class"))
    )


def text_classes(docs: DataFrame, sketcher: Sketcher, test: Test, parts: Parts, apart: Apart) -> DataFrame:
    """``text_key, class_id, keeper_key``: the class of every different text.

    A class holds all texts linked directly or through others, and every exact
    copy: in the end no two texts of different classes share a sketch and pass
    the test.  ``parts`` and ``apart`` rule out pairs that cannot pass it.  ``class_id`` is
    the smallest document id in the class (null if none has one) and ``keeper_key`` the text
    it belongs to.  Null texts count as empty, and empty texts as copies.
    """
    keyed = _keyed(docs)
    texts = _distinct_texts(keyed, sketcher, parts)
    keyed = _without_repeats(keyed)
    shared = _shared_sketches(texts)
    pairs = _candidates(shared)

    def linked(some: DataFrame) -> DataFrame:
        return _verified(_possible(some, texts, apart), keyed, texts, test)

    # Each text first meets the one it shares most sketches with; other pairs
    # matter only where they would join two classes.
    closest = stored(pairs.groupBy("a").agg(F.max_by("b", F.struct("shared", "b")).alias("b")))
    links = linked(closest)
    roots = chain_ends(links.toDF("node", "root"))
    classes = stored(texts.select("node").join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("class")))
    rest = pairs
    for end in ("a", "b"):
        rest = rest.join(classes.toDF(end, f"class_{end}"), end)
    more = linked(stored(rest.where("class_a != class_b").select("a", "b").join(closest, ["a", "b"], "left_anti")))
    classes = _merged(classes, more)

    # Texts that resemble the same one but not each other meet that one, then
    # whatever is still in different classes is compared throughout.
    divided = _divided(shared, classes)
    if not divided.where(F.col("texts") >= MANY_TEXTS).isEmpty():
        met = _with_best_linked(divided, links.union(more)).join(pairs, ["a", "b"], "left_anti")
        merged = _merged(classes, linked(met))
        if merged is not classes:
            classes, divided = merged, _divided(shared, merged)
    between = _all_between(divided, texts, apart).join(pairs, ["a", "b"], "left_anti")
    classes = _merged(classes, _verified(between, keyed, texts, test))

    named = stored(texts.select("node", "text_key", "doc_id").join(classes, "node"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    keepers = named.groupBy("class").agg(
        F.min("doc_id").alias("class_id"), F.min_by("text_key", order).alias("keeper_key")
    )
    return lookup_join(named.select("text_key", "class"), keepers, "class", max_bytes=LOOKUP_BYTES).select(
        "text_key", "class_id", "keeper_key"
    )


def document_classes(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """``doc_id, class_id``, one row per document."""
    keyed = docs.select("doc_id", F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("text_key"))
    return keyed.join(stored(classes), "text_key").select("doc_id", "class_id")


def one_per_class(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """One document of each class, that of the smallest id, with all its columns."""
    keepers = classes.select(F.col("keeper_key").alias("text_key"), F.col("class_id").alias("keeper_id"))
    keyed = docs.select(F.struct("*").alias("doc"), F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("text_key"))
    kept = lookup_join(keyed, keepers.distinct(), "text_key", max_bytes=LOOKUP_BYTES)
    return kept.where(F.col("doc.doc_id").eqNullSafe(F.col("keeper_id"))).dropDuplicates(["text_key"]).select("doc.*")
