"""Near duplicates by fingerprint against all pairs, on texts and fingerprints made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from logalerts.llm import simhash


def _components(prints: list[int], radius: int) -> list[int]:
    """The smallest position that each fingerprint reaches, by comparing all pairs."""
    values = np.array(prints, np.uint64)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= radius
    label = np.arange(len(values))
    while True:
        least = np.where(near, label[None, :], len(values)).min(axis=1)
        if (least == label).all():
            return label.tolist()
        label = least


def _plain_fingerprint(text: str | None) -> int:
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(r.encode(), seed=42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_of_odd_texts():
    texts = [None, "", " \n\t ", "One", "one two", "A b C d", "a  b\tc\nd", "É é É é É", "  a", "x " * 70_000, "a b c d e f A B C D e g"]
    assert [simhash.fingerprint(t) for t in texts] == [_plain_fingerprint(t) for t in texts]


def _made_prints() -> list[int]:
    """A dense ball, a chain of far ends, and scattered values."""
    rng = np.random.default_rng(3)
    flip = lambda value, bits: value ^ sum(1 << int(b) for b in rng.choice(64, bits, replace=False))
    centre = int(rng.integers(2**63))
    ball = [flip(centre, int(rng.integers(6))) for _ in range(500)]
    chain = [int(rng.integers(2**63))]
    for _ in range(40):
        chain.append(flip(chain[-1], 4))
    return [*ball, *chain, *rng.integers(2**64, size=800, dtype=np.uint64).tolist(), 0, 15, 31, 2**64 - 1]


@pytest.mark.parametrize("options", [{}, {"reach": 2, "block_rows": 50}, {"radius": 2}, {"radius": 6, "reach": 1, "block_rows": 7}])
def test_links_equal_those_of_all_pairs(spark, options):
    prints = sorted(set(_made_prints()))
    frame = spark.createDataFrame([(int(np.uint64(p).astype(np.int64)),) for p in prints], "fingerprint long")
    linked = {r.node: r.component for r in simhash.close_fingerprints(frame, **options).collect()}
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    groups, want = {}, _components(prints, options.get("radius", simhash.RADIUS))
    for value, group in zip(signed, want):
        groups.setdefault(linked.get(value, value), set()).add(group)
    assert all(len(g) == 1 for g in groups.values()) and len(groups) == len(set(want))


def test_documents_with_nulls_copies_and_clashing_names(spark):
    base = " ".join(f"w{i}" for i in range(300))
    made = [(5, base), (3, base.upper()), (9, base + " more"), (7, None), (8, ""), (None, base), (4, "something else here now"), (4, "something else here now")]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in made], "doc_id long, text string, component_id int, slice int")
    got = [(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()]
    assert sorted(got, key=str) == sorted([(5, 3), (3, 3), (9, 3), (7, 7), (8, 7), (None, 3), (4, 4), (4, 4)], key=str)
    assert simhash.near_duplicates(docs.limit(0)).collect() == []
