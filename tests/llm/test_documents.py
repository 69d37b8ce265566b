"""Document operators against plain Python versions, on odd rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logalerts.llm import line_dedup, near_duplicates, packing, quality_classifier, quality_rules, source_mix

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size string, line string"


def words(rng, n):
    return " ".join(f"w{rng.randrange(4000)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: nulls, blanks, repeated rows, copies with small edits, one very long text, clashing columns."""
    rng = random.Random(3)
    base = words(rng, 400)
    texts = [None, "", " \n\t\n", "one two", "One TWO", "a b a b a b a b", base, base.upper(), "É x\n  É X \né x", words(rng, 60_000)]
    for _ in range(12):
        edited = base.split()
        edited[rng.randrange(400)] = "edited"
        texts.append(" ".join(edited))
    texts += [f"Shared line\n{words(rng, 60)}\n\n shared LINE " for _ in range(11)]
    made = [(i, t, ("s1", "s2", None)[i % 3], "x", "y") for i, t in enumerate(texts)]
    return made + [made[6], made[6], (None, "no id", "s1", "x", "y")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_line_dedup(docs, rows):
    def key(line):
        return re.sub("[A-Z]+", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    found = Counter(k for _, t in {(r[0], r[1]) for r in rows} for k in {key(x) for x in (t or "").split("\n")} if k)
    want = Counter()
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        left = [x for x in lines if found[key(x)] < 10]
        want[doc_id, len(lines), len(lines) - len(left), "\n".join(left)] += 1
    got = line_dedup.deduplicated(docs).select("doc_id", "n_lines", "n_dropped", F.coalesce("text", F.lit("")))
    assert Counter(map(tuple, got.collect())) == want
    assert any(n for _, _, n, _ in want)


def test_first_occurrence_stays(docs):
    left = line_dedup.deduplicated(docs, keep_first=True).filter(F.lower("text").contains("shared line")).collect()
    assert [(r.doc_id, r.n_dropped) for r in left] == [(22, 1)]


def test_quality_signals(docs, rows):
    def signals(text):
        text = text or ""
        own, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(own[i:i + 3]) for i in range(len(own) - 2)]
        n = Counter(windows)
        again = {i + k for i, w in enumerate(windows) if n[w] > 1 for k in range(3)}
        return (len(own), sum(map(len, own)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again))

    got = quality_rules.judge_documents(docs).collect()
    assert (Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got)
            == Counter((r[0], *signals(r[1])) for r in rows))
    assert all(not r.kept for r in got if r.base_failed)


def test_boilerplate_rejects_depleted_documents_but_no_copies(spark):
    rng = random.Random(5)
    notice, copied = words(rng, 80), "\n".join(words(rng, 30) for _ in range(5))
    made = [(i, f"{notice}\n{words(rng, 20)}\n{words(rng, 20)}", "s") for i in range(20)]
    made += [(i, f"{notice}\n{words(rng, 200)}", "s") for i in range(20, 40)] + [(i, copied, "s") for i in range(40, 60)]
    docs = spark.createDataFrame(made, "doc_id long, text string, source string")
    assert {r.doc_id for r in quality_rules.judge_documents(docs).filter("kept").collect()} == {*range(20, 60)}
    left = {r.doc_id: r.text for r in quality_rules.clean_documents(docs).collect()}
    assert notice not in left[25] and left[45] == copied


def test_boilerplate_is_counted_by_different_documents(spark):
    rng = random.Random(6)
    menus = {source: [words(rng, 8) for _ in range(n)] for source, n in (("ten", 10), ("twenty", 20))}
    made = [("\n".join([*menu, words(rng, 8), words(rng, 8)]), source) for source, menu in menus.items() for _ in range(12)]
    notice = words(rng, 10)
    pages = [f"{notice}\n{words(rng, 60)}" for _ in range(12)]
    made += [(page, "copies") for page in pages + 150 * pages[:1]]
    article = [words(rng, 15) for _ in range(12)]
    for i in range(200):
        edited = [line.split() for line in article]
        edited[rng.randrange(12)][rng.randrange(15)] = f"edited{i}"
        made.append(("\n".join(map(" ".join, edited)), "edits"))
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(made)], "doc_id long, text string, source string")
    left = quality_rules.clean_documents(docs).collect()
    assert Counter(r.source for r in left) == {"copies": 162, "edits": 200}
    assert all(notice not in r.text for r in left) and all(r.text == made[r.doc_id][0] for r in left if r.source == "edits")


def test_unrelated_pages_do_not_change_a_verdict(spark):
    rng = random.Random(8)
    menu = [words(rng, 15) for _ in range(4)]
    ticket = "Your ticket has the number {} and will be answered soon"
    tickets = [(i, "\n".join([*menu, ticket.format(i)]), "s") for i in range(200)]
    others = [(i, f"{words(rng, 60)}\n{ticket.format(7)}", "s") for i in range(200, 212)]
    kept = [{r.doc_id for r in quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
             .filter("kept AND doc_id < 200").collect()} for rows in (tickets, tickets + others)]
    assert kept[0] == kept[1] == set(range(200))


def test_near_duplicates(docs, rows):
    def shingles(text):
        own = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        return {tuple(own[i:i + 5]) for i in range(len(own) - 4)} or ({tuple(own)} if own else set())

    sets = [(r[0], shingles(r[1])) for r in rows if r[0] is not None]
    group = {i: i for i, _ in sets}
    for _ in range(3):
        for i, a in sets:
            for j, b in sets:
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    for options in ({}, {"block_docs": 2}):
        got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs, **options).collect()}
        assert {i: got.get(i, i) for i in group} == group
    assert near_duplicates.one_of_each(docs.dropDuplicates(["doc_id"])).filter("doc_id is not null").count() == len(set(group.values()))


def test_meetings_are_counted_by_part_and_not_by_document(spark):
    rng = random.Random(9)
    texts = [words(rng, 200) for _ in range(100)]
    made = [(i, text) for i, text in enumerate(texts * 2 + [words(rng, 200) for _ in range(50)])]
    docs = spark.createDataFrame(made, "doc_id long, text string").coalesce(1)
    counts = (docs.mapInArrow(near_duplicates._text_values(40, 75), "group long, values binary, docs binary, part long, members binary")
              .groupBy("group").applyInArrow(near_duplicates._meeting_counts, "part long, docs binary, n binary, members binary"))
    assert counts.count() == 40
    often = counts.groupBy("part").applyInArrow(near_duplicates._often_met, "doc_id long").collect()
    assert sorted(r.doc_id for r in often) == list(range(200))


def test_equal_sets_are_compared_once(spark, monkeypatch):
    rng, compared, similar_pairs = random.Random(10), [], near_duplicates.similar_pairs
    text = words(rng, 100).split()
    texts = [" ".join(text)] * 30 + [" ".join(text[1:])] * 30
    monkeypatch.setattr(near_duplicates, "similar_pairs", lambda pairs, *args: compared.append(pairs.count()) or similar_pairs(pairs, *args))
    groups = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {tuple(r) for r in groups} == {(i, 0) for i in range(60)}
    assert sum(compared) == 1


def test_documents_of_a_frequent_value_are_compared_in_bounded_blocks(spark):
    size = {i: 50 + i for i in range(400)}
    met = spark.createDataFrame([(1, i, n, 20) for i, n in size.items()], "value long, doc_id long, size long, blocks long")
    tasks = {}
    for r in near_duplicates.in_block_pairs(met, 75).collect():
        tasks.setdefault(r.pair, []).append((r.doc_id, r.side))
    assert max(map(len, tasks.values())) <= 60
    compared = Counter((a, b) for task in tasks.values() for a, x in task for b, y in task if a < b and (x != y or x == 2))
    assert set(compared.values()) == {1}
    assert all((a, b) in compared for b in size for a in range(b) if 100 * size[a] >= 75 * size[b])


def test_one_of_each_with_repeated_and_missing_ids(spark):
    rng = random.Random(7)
    a, b, c = (words(rng, 50) for _ in range(3))
    made = [(5, a), (5, a), (5, a), (5, b), (None, b), (None, c), (None, c), (3, a), (7, ""), (7, "")]
    left = near_duplicates.one_of_each(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert Counter(map(tuple, left)) == Counter([(3, a), (5, b), (None, c), (7, ""), (7, "")])


def test_source_mix(docs, rows):
    mix = source_mix.mix_sources(docs, block_rows=5).collect()
    assert Counter((r.doc_id, r.size) for r in mix) == Counter((r[0], len(WORD.findall(r[1] or ""))) for r in rows)
    assert all(0 <= r.copies <= 3 for r in mix)
    assert sorted(map(str, mix)) == sorted(map(str, source_mix.mix_sources(docs, block_rows=5).collect()))
    taken = {(r.doc_id, r.nth): r.copies for r in mix if r.copies}
    assert source_mix.mixed_documents(docs, block_rows=5).count() == sum(taken.values())


def test_taken_words_come_near_the_targets(spark):
    rng = random.Random(8)
    sizes = {"a": [3000, *(rng.randrange(1, 40) for _ in range(300))], "b": [900, 850, *range(1, 60)], None: [rng.randrange(1, 300) for _ in range(200)]}
    made = [(source, "w " * n) for source, own in sizes.items() for n in own]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(made)], "doc_id long, source string, text string")
    for options in ({}, {"total_ratio": 0.3}, {"block_rows": 50}):
        taken, target = Counter(), {}
        for r in source_mix.mix_sources(docs, **options).collect():
            taken[r.source] += r.copies * r.size
            target[r.source] = r.target
        # Half of the smallest undecided documents, of which blocks leave few and large ones.
        assert all(abs(taken[s] - target[s]) <= (150 if options.get("block_rows") else 2) for s in sizes), (options, taken, target)


def test_other_columns_stay_as_they_are(spark):
    rng = random.Random(9)
    names = ["_keep", "_boilerplate", "_copies", "_doc_id", "_lines", "_bucket", "_text_hash", "_id", "row", "_row", "count"]
    notice = words(rng, 10)
    made = [(i, f"{notice}\n{words(rng, 80)}", "s", *(f"{n}{i}" for n in names)) for i in range(20)]
    docs = spark.createDataFrame(made, ["doc_id", "text", "source", *names])
    for job in (quality_rules.clean_documents, line_dedup.without_repeated_lines, near_duplicates.one_of_each, source_mix.mixed_documents):
        left = job(docs).collect()
        assert left and all(r[n] == f"{n}{r.doc_id}" for r in left for n in names), job
    pieces = spark.createDataFrame([(i, 0, 5, "b", "o") for i in range(9)], "doc_id long, piece int, length long, _bucket string, offset string")
    assert [(r._bucket, r.offset) for r in packing.pack(pieces, 5).collect()] == [("b", 0)] * 9


def test_source_targets(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 50), ("c", 40), (None, 100)], "source string, size long")
    got = {r.source: r.target for r in source_mix.source_targets(sizes).collect()}
    # a is full at 30; the other 170 are shared 2 : 1 : 5.
    assert got == {"a": 30, "b": pytest.approx(42.5), "c": pytest.approx(21.25), None: pytest.approx(106.25)}


def test_packing(docs, rows):
    path = packing.default_tokenizer()
    plain = Tokenizer.from_file(path)
    got = packing.packed_tokens(docs, path, max_tokens=512).toPandas()
    texts = {r[0]: r[1] for r in rows}
    for doc_id, pieces in got[got.doc_id.notna()].drop_duplicates(["doc_id", "piece"]).groupby("doc_id"):
        pieces = pieces.sort_values("piece")
        ids = plain.encode(texts[doc_id] or "", add_special_tokens=False).ids + [0]
        assert b"".join(pieces.tokens) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert (pieces.length.iloc[1:] == 512).all() and pieces.start.iloc[-1] + pieces.length.iloc[-1] == len(ids)
    for _, sequence in got.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all() and sequence.length.sum() <= 512
    assert got.sequence_id.nunique() <= -(-got.length.sum() // 512) + 1


def test_tokenizer_on_white_space_and_control_strings():
    texts = ["a  b", "x   \ny", "é the\n\n  word", "hi <|endoftext|> yo", "'s !\x1c x", "  a  b", "don't 12ab!! "]
    path = packing.default_tokenizer()
    plain = Tokenizer.from_file(path)
    assert [i.tolist() for i in packing.ByteTokenizer(path).encode_texts(pa.array(texts))] == [
        plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_quality_classifier_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select(F.col("doc_id").alias("id"), "quality")
    held = (quality_classifier.document_quality(spark, folder).filter("held_out")
            .join(labels, F.col("doc_id") == F.col("id")).collect())
    assert len(held) > 40 and sum(r.predicted == r.quality for r in held) >= 0.9 * len(held)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for job in (line_dedup.deduplicated, quality_rules.judge_documents, quality_rules.clean_documents, near_duplicates.near_duplicates,
                source_mix.mix_sources, source_mix.mixed_documents, packing.packed_tokens):
        assert job(none).collect() == [], job
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_classifier.score_documents(none, quality_classifier.train(none, labels)).collect() == []


def test_scores_of_empty_texts(docs, rows):
    weights = quality_classifier.train(docs, docs.select("doc_id", F.lit(1).alias("quality")))
    got = quality_classifier.score_documents(docs, weights).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert hashlib.sha256(weights.tobytes()).digest()
