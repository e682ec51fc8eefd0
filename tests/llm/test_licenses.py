"""Licence templates against a search that tries every reading of every template at every place."""

from __future__ import annotations

import random
import re

import pytest

from orderwatch.llm.licenses import TEMPLATES, Automaton, Template, find_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))


def pattern(markup):
    """The template as a regular expression over words, each followed by a blank."""
    out = ""
    for k, part in enumerate(re.split(r"<<(.*?)>>", markup)):
        if k % 2 == 0:
            out += "".join(re.escape(w) + " " for w in words(part))
        else:
            out += {"optional": "(?:", "end": ")?"}.get(part) or r"(?:\S+ ){0,%s}" % part.split()[1]
    return out


def brute_force(text, templates):
    own = words(text)
    found = set()
    for n, t in enumerate(templates):
        readings = re.compile(pattern(t.markup))
        for begin in range(len(own)):
            ends = [end for end in range(begin + 1, len(own) + 1) if readings.fullmatch("".join(w + " " for w in own[begin:end]))]
            if ends:
                found.add((n, t.label, begin, max(ends)))
    return found


def test_matches_every_reading(spark):
    templates = [
        Template("x", "a b"), Template("y", "a <<optional>>b <<optional>>c<<end>> a<<end>> c"), Template("z", "b <<any 3>> a"),
        Template("x", "c <<optional>>c<<end>> c"), Template("é", "é <<any 1>> <<optional>>a<<end>> b"),
    ]
    pick = random.Random(3)
    texts = [" ".join(pick.choices(["a", "B", "c,", "é", "other"], [4, 4, 4, 1, 1], k=pick.randrange(40))) for _ in range(150)]
    # Odd rows: null, empty, only punctuation, words parted by punctuation alone, a repeated row, a very long text.
    texts += [None, "", " ...", "a-b/c", texts[0], "a b c " * 30_000]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, matches string")
    found = {r["doc_id"]: r for r in find_licenses(rows, templates).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts[:-1]):
        want = brute_force(text, templates)
        assert {tuple(m) for m in found[i]["matches"]} == want and len(found[i]["matches"]) == len(want)
        assert found[i]["n_words"] == len(words(text))
        assert found[i]["covered"] == len({k for _, _, a, b in want for k in range(a, b)})
    assert sum(m["template"] == 0 for m in found[len(texts) - 1]["matches"]) == 30_000


def test_known_wording(spark):
    texts = {
        "Copyright (c) 2020 Some Body. All rights reserved.": {"reserved"},
        "GNU General Public License, version 3.": {"gpl-3"},
        "the GNU General Public License as published by the Free Software Foundation, either version 2": {"gpl-2"},
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": {"mit"},
        "Permission is granted, free of charge, to any person obtaining a copy of this software": set(),
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: {m["label"] for m in r["matches"]} for r in find_licenses(rows, TEMPLATES).collect()}
    assert list(got[i] for i in range(len(texts))) == list(texts.values())
    assert find_licenses(rows.limit(0)).count() == 0


def test_templates_without_fixed_ends_are_refused():
    for markup in ("", "<<optional>>a<<end>>", "<<any 2>> a", "a <<optional>> b"):
        with pytest.raises(ValueError):
            Automaton([Template("x", markup)])
