"""Finds licence wording in texts by templates with optional and replaceable regions.

A template is text with markup. ``<<optional>> ... <<end>>`` encloses words that may be missing, and
``<<any 20>>`` stands for up to 20 words of any kind, such as a holder's name. All other words are
mandatory: they must stand in the text in that order with nothing between them. Letter case,
punctuation and spacing don't count.

The templates are compiled into one automaton over words, which holds no empty moves: each region
only widens the set of states that the next word may leave from. A text is turned into word numbers,
and all places where some template can begin advance through the automaton together.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderwatch.llm.words import hasher, slices, split, word_hashes

# Bytes that part words: all ASCII characters but digits and lower-case letters.
_GAPS = np.arange(256) < 128
_GAPS[[*range(48, 58), *range(97, 123)]] = False
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_MARKUP = re.compile(r"<<(optional|end|any \d+)>>")


class Template(NamedTuple):
    """Licence wording with markup, and the label of texts that hold it."""

    label: str
    markup: str


TEMPLATES = [
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"
                    " <<optional>>and associated documentation files<<end>>"),
    Template("mit", "<<optional>>this software is<<end>> released under the <<optional>>terms of the<<end>> mit license"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("apache-2", "licensed under the apache license version 2"),
    Template("gpl-2", "gnu general public license <<optional>>as published by the free software foundation<<end>>"
                      " <<optional>>either<<end>> <<optional>>version<<end>> <<optional>>v<<end>> 2"),
    Template("gpl-3", "gnu general public license <<optional>>as published by the free software foundation<<end>>"
                      " <<optional>>either<<end>> <<optional>>version<<end>> <<optional>>v<<end>> 3"),
    Template("lgpl", "gnu lesser general public license"),
    Template("agpl-3", "gnu affero general public license"),
    Template("mpl-2", "subject to the terms of the mozilla public license <<optional>>v<<end>> <<optional>>version<<end>> 2"),
    Template("cc0", "creative commons <<optional>>cc0 1 0<<end>> universal <<optional>>public domain dedication<<end>>"),
    Template("cc-by-nc", "licensed under <<optional>>a<<end>> creative commons attribution noncommercial"),
    Template("cc-by-sa", "licensed under <<optional>>a<<end>> creative commons attribution sharealike"),
    Template("reserved", "copyright <<any 12>> all rights reserved"),
]


class Automaton:
    """Templates compiled to moves between states; every match starts in state 0."""

    def __init__(self, templates: Sequence[Template]) -> None:
        self.words: dict[str, int] = {}
        self.accepts = [-1]
        moves: list[tuple[int, int, int]] = []
        for number, (_, markup) in enumerate(templates):
            ends, opened = {0}, []
            for k, part in enumerate(_MARKUP.split(markup)):
                if k % 2 == 0:
                    for word in _WORD.findall(part.lower()):
                        ends = self._move(moves, ends, self.words.setdefault(word, len(self.words)))
                elif part == "optional":
                    opened.append(ends)
                elif part == "end":
                    ends = ends | opened.pop()
                else:
                    last = ends
                    for _ in range(int(part.split()[1])):
                        last = self._move(moves, last, -1)
                        ends = ends | last
            if 0 in ends or opened or (0, -1) in {m[:2] for m in moves}:
                raise ValueError(f"a template must begin and end with words that are not replaceable: {markup}")
            for state in ends:
                self.accepts[state] = number
        self.moves = np.array(sorted(moves), dtype=np.int64).reshape(-1, 3)
        self.labels = [t.label for t in templates]

    def _move(self, moves: list[tuple[int, int, int]], ends: set[int], word: int) -> set[int]:
        self.accepts.append(-1)
        moves += [(end, word, len(self.accepts) - 1) for end in ends]
        return {len(self.accepts) - 1}


class Matcher:
    """Runs an automaton over texts."""

    def __init__(self, automaton: Automaton) -> None:
        self.accepts, self.width = np.array(automaton.accepts), len(automaton.words) + 1
        source, word, self.target = automaton.moves.T if len(automaton.moves) else np.zeros((3, 0), np.int64)
        self.keys = source * self.width + word + 1
        hashes, _ = word_hashes(pa.array(list(automaton.words), pa.string()))
        order = np.argsort(hashes)
        self.hashes, self.numbers = hashes[order], order + 1
        self.begins = np.zeros(self.width, dtype=bool)
        self.begins[word[source == 0] + 1] = True

    def _follow(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each move that a key allows: the key's place, and the state moved to."""
        low, high = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, "right")
        count = high - low
        at = np.arange(count.sum()) + np.repeat(low - (np.cumsum(count) - count), count)
        return np.repeat(np.arange(len(keys)), count), self.target[at]

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where the words of each text begin (one more entry at the end), and for each match in order: text, first word,
        word after the last one, and template. Of matches with one beginning and template the longest counts."""
        w = split(texts, True, _GAPS)
        if not len(self.hashes) or not len(w.start):
            return w.first, np.zeros((0, 4), np.int64)
        own = hasher(w.data)(w.start, w.end)
        place = np.minimum(np.searchsorted(self.hashes, own), len(self.hashes) - 1)
        words = np.where(self.hashes[place] == own, self.numbers[place], 0)
        begin = np.flatnonzero(self.begins[words])
        last = w.first[np.searchsorted(w.first, begin, "right")]
        at, state, found = begin, np.zeros(len(begin), np.int64), []
        while len(at):
            # Word 0 of the automaton's keys is a replaceable one; unknown words have no moves of their own.
            by_word, to = self._follow(np.where(words[at] > 0, state * self.width + words[at], -1))
            by_any, to_any = self._follow(state * self.width)
            row = np.concatenate([by_word, by_any])
            begin, last, at, state = begin[row], last[row], at[row] + 1, np.concatenate([to, to_any])
            accepted = self.accepts[state] >= 0
            found.append(np.stack([begin[accepted], at[accepted], self.accepts[state[accepted]]], axis=1))
            goes_on = at < last
            _, one = np.unique(begin[goes_on] * len(self.accepts) + state[goes_on], return_index=True)
            begin, last, at, state = (x[goes_on][one] for x in (begin, last, at, state))
        begin, end, template = np.concatenate([np.zeros((0, 3), np.int64), *found]).T
        order = np.lexsort((-end, template, begin))
        begin, end, template = begin[order], end[order], template[order]
        longest = np.ones(len(begin), dtype=bool)
        longest[1:] = (begin[1:] != begin[:-1]) | (template[1:] != template[:-1])
        begin, end, template = begin[longest], end[longest], template[longest]
        text = np.searchsorted(w.first, begin, "right") - 1
        return w.first, np.stack([text, begin - w.first[text], end - w.first[text], template], axis=1)


def _covered(matches: np.ndarray, texts: int) -> np.ndarray:
    """Per text, how many words its matches cover."""
    out = np.zeros(texts, np.int64)
    if len(matches):
        text, begin, end, _ = matches.T
        shift = np.int64(1) << 40
        reach = np.maximum.accumulate(text * shift + end)
        before = np.concatenate([[0], reach[:-1]])
        np.add.at(out, text, np.maximum(text * shift + end - np.maximum(text * shift + begin, before), 0))
    return out


def find_licenses(docs: DataFrame, templates: Sequence[Template] = TEMPLATES) -> DataFrame:
    """Per row: doc_id, n_words, covered (words that belong to licence wording) and matches.

    A match has the number of its template, its label, its first word and the word after its last one, counted
    from 0. Null and empty texts have no words and no matches. Repeated rows each give a row; other columns are ignored.
    """
    automaton = Automaton(templates)
    match = pa.struct([("template", pa.int32()), ("label", pa.string()), ("begin", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher, labels = Matcher(automaton), pa.array(automaton.labels, pa.string())
        for batch in batches:
            done = 0
            for texts in slices(batch["text"]):
                first, found = matcher.find(texts)
                text, begin, end, template = found.T
                rows = pa.StructArray.from_arrays(
                    [pa.array(template, pa.int32()), labels.take(pa.array(template)), pa.array(begin), pa.array(end)], fields=list(match))
                offsets = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(done, len(texts)), "n_words": pa.array(np.diff(first)),
                    "covered": pa.array(_covered(found, len(texts))), "matches": pa.ListArray.from_arrays(pa.array(offsets), rows)})
                done += len(texts)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_words long, covered long, matches array<struct<template: int, label: string, begin: long, end: long>>")
