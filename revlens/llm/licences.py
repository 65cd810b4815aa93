"""Licence scans with a generalised suffix automaton of licence wording.

The words of all templates and phrases form one suffix automaton.  A document's
words stream through it and give, at each word, the longest piece of any
template that ends there.  Long pieces are chained in order into spans; a
template whose words are mostly covered adds its label.  Fixed phrases are read
off the same walk, at every place where their words stand consecutively.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that name a licence wherever they stand, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Licence notices as their publishers word them, with their labels.
TEMPLATES = [
    ("mit", "Released under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction",
    ),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
    ),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
]

#: Shortest piece of a template, in words, that counts towards a span.
MIN_PIECE = 3
#: Most other words between two pieces of one span.
MAX_GAP = 8
#: Share of a template's words that a span must cover to add the label.
MIN_COVERED = 0.75

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def words_of(text: str | None) -> list[bytes]:
    """Words of ASCII digits and letters (A-Z lower-cased) and of all other characters beyond ASCII."""
    return _WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())


class Automaton:
    """Suffix automaton of several word sequences.

    ``ends[state]`` lists (sequence, position) of every place where the state's
    strings end.
    """

    def __init__(self, sequences: list[list[int]]):
        self.step: list[dict[int, int]] = [{}]
        self.link, self.longest, self.ends = [-1], [0], [set()]
        for number, sequence in enumerate(sequences):
            last = 0
            for position, word in enumerate(sequence):
                last = self._extend(last, word)
                self.ends[last].add((number, position))
        for state in sorted(range(1, len(self.link)), key=lambda s: -self.longest[s]):
            if self.link[state] > 0:
                self.ends[self.link[state]] |= self.ends[state]

    def _new(self, step: dict[int, int], link: int, longest: int) -> int:
        self.step.append(step)
        self.link.append(link)
        self.longest.append(longest)
        self.ends.append(set())
        return len(self.link) - 1

    def _split(self, parent: int, word: int) -> int:
        """The state that ``parent`` reaches by ``word``, cloned if it also holds longer strings."""
        child = self.step[parent][word]
        if self.longest[child] == self.longest[parent] + 1:
            return child
        clone = self._new(dict(self.step[child]), self.link[child], self.longest[parent] + 1)
        self.link[child] = clone
        while parent >= 0 and self.step[parent].get(word) == child:
            self.step[parent][word] = clone
            parent = self.link[parent]
        return clone

    def _extend(self, last: int, word: int) -> int:
        if word in self.step[last]:
            return self._split(last, word)
        state = self._new({}, 0, self.longest[last] + 1)
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._split(last, word)
        return state

    def advance(self, state: int, length: int, word: int) -> tuple[int, int]:
        """State and length of the longest match after one more word."""
        while state and word not in self.step[state]:
            state = self.link[state]
            length = self.longest[state]
        if word in self.step[state]:
            return self.step[state][word], length + 1
        return 0, 0


@dataclass
class Scan:
    """What one document holds: its words, phrase places (start, label) and template spans."""

    n_words: int
    places: list[tuple[int, str]] = field(default_factory=list)
    spans: list[tuple[str, int, int, float]] = field(default_factory=list)


class Scanner:
    """Scans whole texts for the phrases and templates."""

    def __init__(self, phrases: dict[str, str] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES):
        texts = [*phrases.items(), *((text, label) for label, text in templates)]
        self.labels = [label for _, label in texts]
        self.n_phrases = len(phrases)
        split = [words_of(text) for text, _ in texts]
        self.ids = {w: i for i, w in enumerate(dict.fromkeys(w for words in split for w in words), 1)}
        self.lengths = [len(words) for words in split]
        self.automaton = Automaton([[self.ids[w] for w in words] for words in split])
        self.phrases = self._phrases_by_state([[self.ids[w] for w in words] for words in split[: len(phrases)]])

    def _phrases_by_state(self, phrases: list[list[int]]) -> list[list[int]]:
        """Phrases that end wherever a state's strings end: its own and those of its shorter suffixes."""
        found: list[list[int]] = [[] for _ in self.automaton.link]
        for number, phrase in enumerate(phrases):
            state = 0
            for word in phrase:
                state = self.automaton.step[state][word]
            found[state].append(number)
        for state in sorted(range(1, len(found)), key=lambda s: self.automaton.longest[s]):
            found[state] += found[self.automaton.link[state]]
        return found

    def scan(self, text: str | None) -> Scan:
        words = words_of(text)
        found = Scan(len(words))
        ids = np.fromiter(map(self.ids.get, words, repeat(0)), dtype=np.int64, count=len(words))
        pieces: list[tuple[int, int, int]] = []  # (last word, length, state)
        state = length = 0
        before = -2
        known = np.flatnonzero(ids)
        for at, word in zip(known.tolist(), ids[known].tolist()):
            if at != before + 1:
                if length >= MIN_PIECE:
                    pieces.append((before, length, state))
                state = length = 0
            after, longer = self.automaton.advance(state, length, word)
            if longer <= length and length >= MIN_PIECE:
                pieces.append((before, length, state))
            state, length, before = after, longer, at
            for number in self.phrases[state]:
                if length >= self.lengths[number]:
                    found.places.append((at - self.lengths[number] + 1, self.labels[number]))
        if length >= MIN_PIECE:
            pieces.append((before, length, state))
        found.spans = self._spans(pieces)
        return found

    def _spans(self, pieces: list[tuple[int, int, int]]) -> list[tuple[str, int, int, float]]:
        """Chain the pieces of each template in text and template order; keep well covered ones."""
        spans = []
        open_chains: dict[int, tuple[int, int, int, int]] = {}  # first word, last word, template end, covered

        def close(number: int) -> None:
            first, last, _, covered = open_chains.pop(number)
            if (share := covered / self.lengths[number]) >= MIN_COVERED:
                spans.append((self.labels[number], first, last, min(share, 1.0)))

        for last, length, state in pieces:
            best: dict[int, int] = {}
            for number, end in self.automaton.ends[state]:
                if number >= self.n_phrases:
                    follows = number in open_chains and end - length + 1 > open_chains[number][2]
                    if number not in best or follows:
                        best[number] = end
            for number, end in best.items():
                first = last - length + 1
                chain = open_chains.get(number)
                if chain and first - chain[1] - 1 <= MAX_GAP and end - length + 1 > chain[2] and first > chain[1]:
                    open_chains[number] = (chain[0], last, end, chain[3] + length)
                    continue
                if chain:
                    close(number)
                open_chains[number] = (first, last, end, length)
        for number in list(open_chains):
            close(number)
        return sorted(spans, key=lambda s: (s[1], s[2], s[0]))


RESULT = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    "score double, spans array<struct<label:string,first_word:long,last_word:long,covered:double>>"
)


def licence_scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct ``licence`` of what each whole text says about its licence.

    A null or empty text has no words, no places, empty labels and score 0.  The
    score is the best covered share of any template or phrase.
    """

    @F.pandas_udf(RESULT)
    def scans(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scanner = Scanner()
        names = [part.split(" ")[0] for part in RESULT.split(", ")]
        for batch in batches:
            rows = []
            for found in map(scanner.scan, batch):
                starts = [start for start, _ in found.places]
                base = {label for _, label in found.places}
                every = base | {label for label, *_ in found.spans}
                score = 1.0 if base else max((s[3] for s in found.spans), default=0.0)
                first, last = (min(starts), max(starts)) if starts else (None, None)
                spans = [dict(zip(("label", "first_word", "last_word", "covered"), s)) for s in found.spans]
                labels = ",".join(sorted(base)), ",".join(sorted(every))
                rows.append((found.n_words, len(starts), first, last, *labels, score, spans))
            out = pd.DataFrame(rows, columns=names)
            yield out.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.withColumn("licence", scans(F.col(text)))
