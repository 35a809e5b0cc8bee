"""Periodic runs, the Merkle manifest and best-fit packing against plain versions, on small rows made for the tests."""

import os
import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hourglass.llm.best_fit import OpenBins, fill, pack_whole
from hourglass.llm.merkle_manifest import merkle_manifest
from hourglass.llm.periodic_runs import derivations, periodic_runs


def plain_runs(words):
    """All maximal runs by trying every period; of one stretch's periods the smallest counts."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        begin = 0
        for at in range(period, len(words) + 1):
            if at == len(words) or words[at] != words[at - period]:
                if at - begin >= max(6, 4 * period):
                    found.setdefault((begin, at - begin), period)
                begin = at - period + 1
    return sorted((begin, length, period) for (begin, length), period in found.items())


def texts_with_runs():
    rng = random.Random(8)
    texts = ["", None, " \t\n", "one", "a a a a a", "a a a a a a", "A a A a A a a A", " x\x0by x y\x0cx y x y ", "            b"]
    texts += ["w " * 999, "p q r " * 400 + "p q " * 300, " ".join(f"u{k}" for k in range(3000)) + " the end"]
    texts += [texts[-1]] * 2
    for _ in range(400):
        words = [rng.choice("abcd"[: rng.randint(1, 4)]) for _ in range(rng.randint(0, 60))]
        at, period = rng.randint(0, len(words)), rng.randint(1, 12)
        words[at:at] = (words[at : at + period] or ["z"]) * rng.randint(1, 9)
        texts.append(" ".join(words))
    passage = " ".join(rng.choice(["the", "of", "and", "sea", "sky"]) for _ in range(150))
    return texts + [f"{passage} {passage} {passage} {passage} the", f"x {passage} y {passage}"]


def test_runs_match_a_search_of_all_periods(spark):
    texts = texts_with_runs()
    table = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = {r.doc_id: r for r in periodic_runs(table).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = plain_runs(words)
        assert [tuple(r) for r in found[k].runs] == runs, text
        gone = {i for begin, length, period in runs for i in range(begin + period, begin + length)}
        assert found[k].collapsed == b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        assert found[k].n_words == len(words)
    assert periodic_runs(table.limit(0)).count() == 0


def test_grammar_covers_each_text_once():
    rng = np.random.default_rng(2)
    words, owner = rng.integers(0, 5, 3000), np.sort(rng.integers(0, 40, 3000))
    symbol, low, middle, high = derivations(words, owner)
    # Each inner boundary of a text belongs to one place, and a symbol always stands for the same words.
    assert sorted(middle.tolist()) == [k for k in range(1, 3000) if owner[k] == owner[k - 1]]
    meaning = defaultdict(set)
    for s, a, m, b in zip(symbol, low, middle, high):
        assert a < m < b and owner[a] == owner[b - 1]
        meaning[s].add((m - a, words[a:b].tobytes()))
    assert all(len(m) == 1 for m in meaning.values()) and len(meaning) < len(symbol) / 2


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def value(v):
    return "-" if v is None else f"{len(str(v).encode())}:{v}"


def plain_manifest(rows):
    """Leaf, subroot, root and siblings of every row, level by level in lists."""
    leaves = {i: h(*map(value, row)) for i, row in enumerate(rows)}
    siblings, groups = defaultdict(list), defaultdict(list)
    for i, row in enumerate(rows):
        groups[row[1]].append(i)

    def top(nodes):
        # A node is its digest and the rows below it.
        while len(nodes) > 1:
            runs = [nodes[k : k + 3] for k in range(0, len(nodes), 3)]
            for run in runs:
                for _, below in run:
                    for i in below:
                        siblings[i] += [d for d, others in run if others is not below]
            nodes = [(h(*[d for d, _ in run]), [i for _, below in run for i in below]) for run in runs]
        return nodes[0]

    subroots = []
    for source in sorted(groups, key=lambda s: (s is not None, (s or "").encode())):
        ordered = sorted(groups[source], key=lambda i: (rows[i][0] is not None, rows[i][0], leaves[i]))
        subroots.append(top([(leaves[i], [i]) for i in ordered]))
    of = {i: digest for digest, below in subroots for i in below}
    root = top(subroots)[0]
    return sorted((rows[i][0] or -1, leaves[i], of[i], root, "".join(siblings[i])) for i in leaves)


@pytest.mark.parametrize("block_levels", [1, 2, 7])
def test_manifest_matches_lists(spark, block_levels):
    big = 2**53 + 1
    sizes = {"a": 28, "b": 1, "": 3, None: 2, "é": 10, "Z": 9, "c": 4}
    rows, k = [], big
    for source, n in sizes.items():
        for _ in range(n):
            k += 1
            rows.append((k, source, None if k % 5 == 0 else "en", k % 7, None if k % 11 == 0 else f"line {k}\nendß"))
    rows += [rows[-1], (rows[-1][0], "c", None, None, ""), (None, "c", "en", 1, "no id")]
    kinds = "doc_id long, source string, lang string, n_chars long, text string, node string"
    docs = spark.createDataFrame([(*r, "extra") for r in rows], kinds).repartition(3)
    found = merkle_manifest(docs, block_levels=block_levels).collect()
    assert all(r.verified and r.folded_root == r.root for r in found)
    plain = [(r.doc_id or -1, r.leaf, r.subroot, r.root, "".join(r.proof).replace(".", "")) for r in found]
    assert sorted(plain) == plain_manifest(rows)
    # A copy without line breaks is found out exactly where a text had one.
    altered = merkle_manifest(docs, F.replace("text", F.lit("\n"), F.lit("")), block_levels).collect()
    texts = {h(*map(value, r)): r[4] for r in rows}
    assert all(r.verified == ("\n" not in (texts[r.leaf] or "")) for r in altered)


def test_manifest_of_one_and_of_no_row(spark):
    docs = spark.createDataFrame([(7, None, None, None, None)], "doc_id long, source string, lang string, n_chars long, text string")
    row = merkle_manifest(docs).first()
    assert row.leaf == row.subroot == row.root == h("1:7", "-", "-", "-", "-") and row.verified
    assert merkle_manifest(docs.limit(0)).count() == 0


def test_pieces_go_where_they_fit_best():
    bins = OpenBins(10, 2)
    assert [list(bins.put(name, size)) for name, size in [("a", 7), ("b", 5), ("c", 3), ("d", 10)]] == [[], [], [["a", "c"]], [["d"]]]
    # Two are open; the fullest one makes way for a third.
    assert [list(bins.put(name, size)) for name, size in [("e", 8), ("f", 9)]] == [[], [["e"]]]
    assert list(bins.rest()) == [(1, ["f"]), (5, ["b"])]


def test_few_sequences_are_needed():
    rng = random.Random(1)
    sizes = [min(2047, int(rng.lognormvariate(6, 1)) + 1) for _ in range(20_000)]
    full = sum(1 for _ in fill(((k, 0, 0, n, b"") for k, n in enumerate(sizes)), 2048, 1024, 1000))
    assert full <= 1.005 * sum(sizes) / 2048 + 1


def test_documents_are_packed_whole(spark):
    rng = random.Random(9)
    words = ["alpha", "BETA", "gamma's", "déjà", "12345", "x" * 40, "<|endoftext|>", " mid dle", "é", "!?", "\n\n", "ΣΣ", "it'LL", "don't,\"", "\x01\x7f", "a<|startoftext|>b", "T\u0308"]
    texts = [None, "", "  ", *(" ".join(rng.choices(words, k=rng.choice([3, 10, 40, 300]))) for _ in range(150))]
    docs = spark.createDataFrame([(k if k else None, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coder = Tokenizer.from_file(path)
    expected = {k: [*coder.encode(t or "", add_special_tokens=False).ids, 0] for k, t in enumerate(texts)}
    for shard_tokens in (4_000_000, 500):
        rows = pack_whole(docs, path, window=128, shard_tokens=shard_tokens).collect()
        found, sequences = defaultdict(list), defaultdict(list)
        for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
            assert r.offset == sum(sequences[r.sequence_id]) and r.length * 4 == len(r.ids)
            sequences[r.sequence_id].append(r.length)
        for r in sorted(rows, key=lambda r: r.piece):
            assert (r.piece * 128, r.start) == (r.start, len(found[r.doc_id or 0]))
            found[r.doc_id or 0] += np.frombuffer(r.ids, "<u4").tolist()
            assert r.length == 128 or r.start + r.length == len(expected[r.doc_id or 0])
        assert found == expected and max(map(sum, sequences.values())) <= 128
    assert pack_whole(docs.limit(0), path).count() == 0
