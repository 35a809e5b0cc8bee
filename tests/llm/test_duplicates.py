"""Exact and near duplicates, and benchmark passages, on small rows made for the tests."""

import contextlib
import io
import random
import re
import tracemalloc
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hourglass.llm import decontamination
from hourglass.llm.decontamination import drop_leaks, find_leaks
from hourglass.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from hourglass.llm.graph import connected_components
from hourglass.llm.near_dedup import drop_near_duplicates, near_duplicates
from hourglass.llm.shingles import shingle_sets

# A column named like an operator's own helper columns must do no harm.
DOCS = "doc_id long, text string, digest string, row string"


def docs(spark, rows):
    return spark.createDataFrame([(i, t, f"d{i}", None) for i, t in rows], DOCS)


@pytest.mark.parametrize("filter_words", [1, 1 << 10])
def test_exact_duplicates(spark, filter_words):
    # One filter word marks nearly every row as a possible repeat; the result is the same.
    rows = [(1, "a b"), (2, "A b"), (3, "a b"), (9, "a b"), (4, None), (5, ""), (6, "x" * 100_000), (None, "alone"), (7, "a b ")]
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs(spark, rows), filter_words).collect()}
    assert found == {
        1: (9, 3, False), 3: (9, 3, False), 9: (9, 3, True), 2: (2, 1, True), 7: (7, 1, True),
        4: (5, 2, False), 5: (5, 2, True), 6: (6, 1, True), None: (None, 1, True),
    }
    kept = drop_exact_duplicates(docs(spark, rows), filter_words)
    assert kept.columns == ["doc_id", "text", "digest", "row"]
    assert {r.doc_id for r in kept.collect()} == {2, 5, 6, 7, 9, None}


def test_repeated_rows_leave_one(spark):
    kept = drop_exact_duplicates(docs(spark, [(1, "same"), (1, "same"), (None, "other"), (None, "other")]))
    assert sorted((r.text for r in kept.collect())) == ["other", "same"]


def test_components(spark):
    chain = [(i, i + 1) for i in range(1, 40)]
    edges = spark.createDataFrame([*chain, (100, 101), (101, 100), (102, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, 100: 100, 101: 100, 102: 100}
    assert connected_components(edges.limit(0)).count() == 0


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_shingles_of_many_texts_take_little_memory():
    texts = [" ".join(f"w{k * n % 997}" for k in range(2000)) for n in range(1, 801)]
    tracemalloc.start()
    found, offsets = shingle_sets(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150_000_000 < 20 * sum(map(len, texts))
    alone = shingle_sets(texts[700:701])[0]
    assert found[offsets[700] : offsets[701]].tolist() == alone.tolist()


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(3)
    rows, base = [], [[rng.choice("abcdefghijkl") * rng.randint(1, 3) for _ in range(rng.randint(30, 120))] for _ in range(12)]
    for i in range(120):
        words = list(base[i % 12])
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = f"w{rng.randrange(50)}"
        rows.append((i, " ".join(words)))
    rows += [(200, None), (201, ""), (202, " \t\n"), (203, "two words"), (204, "TWO  words"), (205, "two")]
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 85 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    # Blocks of few characters make families fall into many of them.
    for block_chars in (4_000_000, 1_000):
        found = {r.doc_id: r for r in near_duplicates(docs(spark, rows), block_chars=block_chars).collect()}
        assert {i: r.component_id for i, r in found.items()} == root
        assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
        assert all(r.kept == (r.component_id == i) for i, r in found.items())


def test_long_chains_link_only_true_neighbours(spark):
    # Each text shares half of its words with the next; every tenth has a copy with one word changed.
    rows = []
    for i in range(200):
        words = [f"w{k}" for k in range(40 * i, 40 * i + 80)]
        rows.append((2 * i, " ".join(words)))
        if i % 10 == 0:
            rows.append((2 * i + 1, " ".join([*words[:-1], "changed"])))
    found = {r.doc_id: r.component_id for r in near_duplicates(docs(spark, rows), block_chars=5_000).collect()}
    assert found == {i: i - i % 2 for i, _ in rows}


def test_near_duplicates_keep_rows_without_id(spark):
    kept = drop_near_duplicates(docs(spark, [(None, "one two three"), (None, "one two three"), (2, "one two three"), (1, "one two three")]))
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "None", "None"]
    assert drop_near_duplicates(docs(spark, [])).count() == 0


@pytest.mark.parametrize("broadcast_hashes", [0, 2_000_000])
def test_leaks_tolerate_substitutions(spark, monkeypatch, broadcast_hashes):
    monkeypatch.setattr(decontamination, "BROADCAST_HASHES", broadcast_hashes)
    rng = random.Random(4)
    words = [f"word{k}" for k in range(400)]
    item = [rng.choice(words) for _ in range(40)]

    def filler(n):
        return [rng.choice(words) for _ in range(n)]

    changed = [f"other{k}" if k % 9 == 4 else w for k, w in enumerate(item)]
    strange = [f"other{k}" if k % 2 else w for k, w in enumerate(item)]
    rows = {
        1: filler(50) + item + filler(50), 2: filler(300) + changed, 3: filler(20) + strange, 4: filler(500),
        5: item[:25] + filler(40), 6: [w.upper() + "," for w in item], 7: ["short", "item"],
    }
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (4, "Short item!"), (5, "short ITEM")], "item_id long, text string")
    table = docs(spark, [*((i, " ".join(w)) for i, w in rows.items()), (8, None), (None, " ".join(item))])
    assert {r.item_id for r in find_leaks(table, benchmark).collect()} == {1, 4}
    kept = drop_leaks(table, benchmark)
    assert kept.columns == table.columns and {r.doc_id for r in kept.collect()} == {3, 4, 8}
    assert drop_leaks(table, benchmark.limit(0)).count() == table.count()


def test_large_benchmarks_move_no_token_arrays_of_documents(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BROADCAST_HASHES", 0)
    table = docs(spark, [(1, "some text of a few words")])
    plan = find_leaks(table, spark.createDataFrame([(1, "text of a few words more")], "item_id long, text string"))
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        plan.explain("formatted")
    moved = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]", buffer.getvalue())
    assert len(moved) > 3 and not any(re.search(r"\btokens#", columns) for columns in moved), moved


def test_items_of_common_words_match_nothing(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choice(["the", "of", "and", f"word{rng.randint(0, 10**6)}"]) for _ in range(60)) for _ in range(300)]
    texts[7] += " zyzzyva"
    benchmark = spark.createDataFrame([(1, "The"), (2, "of the"), (3, "Zyzzyva"), (4, "and of the and the")], "item_id long, text string")
    table = docs(spark, list(enumerate(texts)))
    assert {r.doc_id for r in table.collect()} - {r.doc_id for r in drop_leaks(table, benchmark).collect()} == {7}
    expected = {r.item_id: r.expected for r in decontamination.expected_by_chance(table, benchmark).collect()}
    words = " ".join(texts).split()
    assert expected[1] == pytest.approx(words.count("the") / 300)
    assert expected[2] == pytest.approx(words.count("the") * words.count("of") / len(words) / 300)


def test_short_and_substituted_items_inside_long_texts(spark):
    rng = random.Random(5)
    items = {n: [f"item{n}x{k}" for k in range(n)] for n in [*range(1, 24), 60]}
    rows, expected = [], set()
    for n, item in items.items():
        for _ in range(12):
            # As many substitutions as are allowed, and one more; of the long item only 20 tokens.
            held, allowed = item[-20:] if n == 60 else item, min(n, 20) // 5
            for changes in (allowed, allowed + 1):
                at = set(rng.sample(range(len(held)), min(changes, len(held))))
                text = [f"other{k}" if k in at else w for k, w in enumerate(held)]
                best = max(sum(k not in at for k in range(a, a + min(n, 20))) for a in range(len(held) - min(n, 20) + 1))
                if best >= 0.8 * min(n, 20):
                    expected.add((len(rows), n))
                rows.append((len(rows), " ".join([f"a{k}" for k in range(rng.randint(0, 40))] + text + [f"b{k}" for k in range(rng.randint(0, 40))])))
    table = docs(spark, rows)
    found = find_leaks(table, spark.createDataFrame([(n, " ".join(i)) for n, i in items.items()], "item_id long, text string"))
    numbered = table.select("doc_id", F.xxhash64("doc_id", "text").alias("row_hash")).join(found, "row_hash")
    assert {(r.doc_id, r.item_id) for r in numbered.collect()} == expected and len(expected) >= 12 * len(items)


def test_repeated_texts_have_equal_verdicts(spark):
    groups = defaultdict(set)
    for r in exact_duplicates(docs(spark, [(i, f"t{i % 5}") for i in range(500)])).collect():
        groups[r.text_sha256].add((r.keep_id, r.group_size))
    assert sorted(g.pop() for g in groups.values()) == [(495 + k, 100) for k in range(5)]
