"""Document operators against brute force on made-up texts: copies, near copies, repeats, odd rows."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
import pytest
import xxhash
from pyspark.sql import functions as F

from orderwatch.llm import exact_duplicates, mixing, near_duplicates, repeats


def _texts(seed: int) -> list[tuple[int | None, str | None]]:
    """Random texts with shared passages, copies and near copies, plus null, empty and blank ones."""
    r = random.Random(seed)
    words = [f"w{k}" for k in range(60)] + ["Äpfel", "B", "b"]
    passage = [r.choice(words) for _ in range(30)]
    rows: list[tuple[int | None, str | None]] = []
    for k in range(90):
        text = [r.choice(words) for _ in range(r.randrange(1, 90))]
        if k % 3 == 0:
            at = r.randrange(len(text) + 1)
            text[at:at] = passage[r.randrange(8):30 - r.randrange(8)]
        rows.append((k, r.choice([" ", "\n", "\t "]).join(text)))
    rows += [(100 + k, rows[k][1]) for k in range(0, 40, 4)]
    rows += [(200 + k, rows[k][1] + " w1") for k in range(0, 40, 5)]
    rows += [(300, None), (301, ""), (302, " \n "), (303, "one two"), (304, "w3 " * 3000), (305, "w3 " * 3000)]
    r.shuffle(rows)
    return rows


def test_repeated_passages_match_brute_force(documents):
    rows = _texts(1)
    first: dict[tuple, int] = {}
    for i, text in rows:
        w = (text or "").encode().split()
        for k in range(len(w) - 12):
            first[tuple(w[k:k + 13])] = min(i, first.get(tuple(w[k:k + 13]), i))
    expected = {}
    for i, text in rows:
        w = (text or "").encode().split()
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < i for j in range(k, k + 13)}
        expected[i] = (len(w), len(gone), sha256(b" ".join(x for k, x in enumerate(w) if k not in gone)).hexdigest())
    got = repeats.remove_repeats(documents(rows)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == expected
    assert any(x[1] for x in expected.values())


def test_repeats_across_chunks(documents, monkeypatch):
    monkeypatch.setattr(repeats.chunks.in_chunks, "__defaults__", (2_000,))
    whole = {r.doc_id: r for r in repeats.remove_repeats(documents(_texts(2))).collect()}
    assert whole == {r.doc_id: r for r in repeats.remove_repeats(documents(_texts(2)), per_anchor=2).collect()}
    monkeypatch.setattr(repeats.chunks.in_chunks, "__defaults__", (10_000_000,))
    assert whole == {r.doc_id: r for r in repeats.remove_repeats(documents(_texts(2))).collect()}


def test_rows_of_a_chunk_may_change_their_order_between_steps(documents):
    texts = _texts(2)
    whole = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in repeats.remove_repeats(documents(texts)).collect()}
    r = random.Random(1)

    def read(chunk):
        rows = [x for x in texts if x[0] % 2 == chunk]
        r.shuffle(rows)
        return pa.table({"doc_id": [i for i, _ in rows], "text": pa.array([t for _, t in rows], pa.string()), "chunk": [chunk] * len(rows)})

    def of(table, chunk):
        return table.filter(pc.equal(table["chunk"], chunk))

    seen = repeats._answer(5000, pa.concat_tables([repeats._ask(1, 13, read(k)) for k in (0, 1)]))
    sent = pa.concat_tables([repeats._send(1, 13, read(k), of(seen, k)) for k in (0, 1)])
    spans = repeats._search(13, sent)
    kept = pa.concat_tables([repeats._keep(13, read(k), of(spans, k)) for k in (0, 1)]).to_pylist()
    assert {x["doc_id"]: (x["n_words"], x["n_removed"], x["kept_sha256"]) for x in kept} == whole


def test_repeats_of_rows_without_id(documents):
    text = " ".join(f"w{k}" for k in range(30))
    got = repeats.remove_repeats(documents([(None, text), (2**53 + 1, text), (2**53, text), (None, text)])).collect()
    assert {(r.doc_id, r.n_removed) for r in got} == {(None, 0), (2**53, 0), (2**53 + 1, 30)} and len(got) == 4


def test_a_stock_phrase_spreads_over_shards():
    r = random.Random(9)

    def table(texts):
        return pa.table({"doc_id": range(len(texts)), "text": texts, "chunk": [0] * len(texts)})

    def words(n):
        return " ".join(f"w{r.randrange(10**9)}" for _ in range(n))

    # Of many made-up phrases, the one with the least hash anchors nearly all windows that hold it.
    phrases = [words(5) for _ in range(5000)]
    phrase = phrases[int(repeats._stretches(table(phrases), 5)[1].argmin())]
    docs = table([f"{words(8)} {phrase} {words(8)}" for _ in range(400)])
    asked = repeats._ask(8, 13, docs)
    answers = pa.concat_tables([repeats._answer(100, asked.slice(k, 1)) for k in range(len(asked))])
    sent = [len(x) for x in repeats.chunks.arrays(repeats._send(8, 13, docs, answers)["docs"], "i8")]
    assert sum(sent) >= 400 and max(sent) < sum(sent) / 4


@pytest.mark.parametrize("rows_per_salt", [3, 20_000])
def test_exact_copies(documents, rows_per_salt):
    rows = _texts(3) + [(7, "twice"), (7, "twice"), (None, "twice"), (None, "only null ids")]
    groups: dict[str, list[int | None]] = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    got = exact_duplicates.group_copies(documents(rows), rows_per_salt).collect()
    assert len(got) == len(rows)
    for r in got:
        group = groups[r.text or ""]
        assert (r.group_size, r.keep_id) == (len(group), max((i for i in group if i is not None), default=None))
        assert r.text_sha256 == sha256((r.text or "").encode()).hexdigest()
    assert Counter(r.text or "" for r in got if r.kept) == Counter(groups.keys())
    assert sum(r.text is None for r in got) == 1


def test_copies_of_one_text_stay_spread(spark, documents):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = exact_duplicates.group_copies(documents([(k, "one text") for k in range(4000)]), 50)
        sizes = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(sizes) == 4000 and max(sizes) < 3000


def _fingerprint(text: str | None) -> int:
    w = (text or "").encode().lower().split()
    shingles = [b" ".join(w[k:k + 4]) for k in range(max(1, len(w) - 3))] if w else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(documents, monkeypatch):
    rows = _texts(4)
    prints = {i: _fingerprint(t) for i, t in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
    for most in (4096, 2):
        monkeypatch.setattr(near_duplicates.in_cells, "__defaults__", (most,))
        got = near_duplicates.near_groups(documents(rows)).collect()
        assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    kept = near_duplicates.keep_one_each(documents(rows + [(None, "no id"), (0, "again")]))
    assert kept.columns == documents(rows).columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and {i for i in ids if i} <= set(group.values())


def test_mixing_reaches_target_weights(documents):
    sources = ["big"] * 3000 + ["small"] * 600 + [None] * 400
    docs = documents([(k, "five words are in here") for k in range(4000)], sources)
    got = mixing.mix_sources(docs, {"big": 1, "small": 1, None: 2}, seed=3).collect()
    share = Counter(r.source for r in got)
    assert abs(len(got) - 4000) < 400
    assert abs(share["big"] / len(got) - 0.25) < 0.03 and abs(share[None] / len(got) - 0.5) < 0.05
    copies = Counter(r.doc_id for r in got if r.source == "small")
    assert abs(sum(n == 1 for n in copies.values()) / 600 - 0.315) < 0.06  # Poisson with mean 5 / 3
    again = mixing.mix_sources(docs.repartition(7), {"big": 1, "small": 1, None: 2}, seed=3).collect()
    assert Counter(again) == Counter(got)
    assert [r.doc_id for r in got[:50]] != sorted(r.doc_id for r in got[:50])


def test_empty_tables(documents):
    none = documents([])
    assert repeats.remove_repeats(none).collect() == []
    assert exact_duplicates.group_copies(none).collect() == []
    assert near_duplicates.keep_one_each(none).collect() == []
    assert mixing.mix_sources(none).collect() == []
