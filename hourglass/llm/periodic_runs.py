"""Stretches of words that repeat with a period, found on a grammar of the texts.

Re-Pair replaces the pairs of neighbouring symbols that occur more than once by new
symbols, most frequent first, until no pair repeats; what is left of each text is then
joined pair by pair.  A run of words lies whole within some symbol's expansion and across
the boundary of its two parts, so each distinct symbol is searched once, around that
boundary only.  What it holds is carried to every place where the symbol stands, and the
stretches of one period that overlap are merged into maximal runs.  All steps work on the
arrays of many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.common import pieces
from hourglass.llm.shingles import mixed

#: A run holds its period so many times, and so many words, at least.
REPEATS, LEAST_WORDS = 4, 6
#: Pairs of places that are compared at a time.
PAIRS_AT_ONCE = 4_000_000

#: Two primes below 2^31 and a base for each, for hashes of stretches of words.
_PRIMES, _BASES = (2147483647, 2147483629), (1103515245, 747796405)


def _chosen(rank: np.ndarray, allowed: np.ndarray) -> np.ndarray:
    """Places of pairs to replace: no two overlap, higher ranks go first, and none that could be is left."""
    places = np.flatnonzero(allowed)
    # Within a row of equal pairs every second one is preferred.
    fresh = np.ones(len(places), bool)
    fresh[1:] = (places[1:] != places[:-1] + 1) | (rank[places[1:]] != rank[places[:-1]])
    since = np.arange(len(places)) - np.maximum.accumulate(np.where(fresh, np.arange(len(places)), 0))
    order = np.full(len(allowed) + 2, -1, np.int64)
    order[places + 1] = 2 * rank[places] + 1 - since % 2
    found = []
    while len(places):
        own = order[places + 1]
        best = places[(own > order[places]) & (own >= order[places + 2])]
        found.append(best)
        order[best + 1] = order[best] = order[best + 2] = -1
        places = places[order[places + 1] >= 0]
    return np.sort(np.concatenate(found)) if found else places


def derivations(words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A grammar of many texts, as the places of its symbols.

    ``words`` are small numbers, ``owner`` each word's text.  Returns for every place where
    a symbol of two parts stands: the symbol, its first word, its second part's first word
    and its end.
    """
    symbols, begins = words.astype(np.int64), np.arange(len(words))
    ends, fresh, out = begins + 1, int(words.max(initial=-1)) + 1, []
    repeats = True
    while len(symbols) > 1:
        inside = owner[1:] == owner[:-1]
        if repeats:
            pair, kind, times = np.unique(symbols[:-1] << 32 | symbols[1:], return_inverse=True, return_counts=True)
            often = inside & (times[kind] > 1)
            repeats = bool(often.any())
        if repeats:
            rank = np.empty(len(times), np.int64)
            # Equally frequent pairs go in random order, so that long chains of them are cut in many places at once.
            rank[np.lexsort((mixed(pair.astype(np.uint64)), times))] = np.arange(len(times))
            at = _chosen(rank[kind], often)
            made = fresh + kind[at]
            fresh += len(times)
        elif inside.any():
            first = np.concatenate([[True], ~inside])
            since = np.arange(len(owner)) - np.maximum.accumulate(np.where(first, np.arange(len(owner)), 0))
            at = np.flatnonzero(inside & (since[:-1] % 2 == 0))
            made = fresh + np.arange(len(at))
            fresh += len(at)
        else:
            break
        out.append((made, begins[at], begins[at + 1], ends[at + 1]))
        symbols[at], ends[at] = made, ends[at + 1]
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        symbols, begins, ends, owner = symbols[kept], begins[kept], ends[kept], owner[kept]
    return tuple(np.concatenate(c) for c in zip(*out)) if out else (np.empty(0, np.int64),) * 4


class Stretches:
    """Says how far the words after two places, or before them, agree."""

    def __init__(self, words: np.ndarray):
        self.sums, self.powers = [], []
        for prime, base in zip(_PRIMES, _BASES):
            powers = np.ones(len(words) + 1, np.int64)
            done = 1
            while done < len(powers):
                more = min(done, len(powers) - done)
                powers[done : done + more] = powers[:more] * pow(base, done, prime) % prime
                done += more
            self.powers.append(powers)
            self.sums.append(np.concatenate([[0], np.cumsum((words.astype(np.int64) + 1) * powers[:-1] % prime) % prime]))

    def _equal(self, first: np.ndarray, second: np.ndarray, size: np.ndarray) -> np.ndarray:
        same = np.ones(len(first), bool)
        for prime, sums, powers in zip(_PRIMES, self.sums, self.powers):
            a = (sums[first + size] - sums[first]) % prime * powers[second - first] % prime
            same &= a == (sums[second + size] - sums[second]) % prime
        return same

    def agreeing(self, first: np.ndarray, second: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """Words that agree from ``first`` < ``second`` on, or backwards before them, up to ``most``."""
        size = np.zeros(len(first), np.int64)
        for bit in reversed(range(int(most.max(initial=0)).bit_length())):
            step = np.flatnonzero(size + (1 << bit) <= most)
            more = size[step] + (1 << bit)
            shift = -more if back else 0
            good = step[self._equal(first[step] + shift, second[step] + shift, more)]
            size[good] += 1 << bit
        return size


def _repeated_places(pairs: np.ndarray, middle: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each boundary the distances at which the words beside it come again within the larger half of a run.

    Gives the boundary's number and the two places compared, the left one first.
    """
    order = np.argsort(pairs, kind="stable")
    size = len(pairs) + 1
    keys = pairs[order] * size + order
    # To the right: the pair that begins at the boundary, up to half of the right part.
    # To the left: the pair that ends there, down to half of the left part.
    for anchor, first, last in ((middle, middle + 1, middle + (high - middle) // 2), (middle - 2, np.maximum(low, middle - 2 - (middle - low) // 2), middle - 3)):
        known = np.flatnonzero((anchor >= low) & (anchor + 2 <= high) & (last >= first))
        own = pairs[anchor[known]] * size
        begin = np.searchsorted(keys, own + first[known])
        count = np.searchsorted(keys, own + last[known], "right") - begin
        known, begin, count = known[count > 0], begin[count > 0], count[count > 0]
        cuts = np.searchsorted(np.cumsum(count), np.arange(0, count.sum(), PAIRS_AT_ONCE))
        for a, b in zip(cuts, [*cuts[1:], len(count)]):
            n = count[a:b]
            node = np.repeat(known[a:b], n)
            other = order[np.repeat(begin[a:b] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            yield node, np.minimum(anchor[node], other), np.maximum(anchor[node], other)


def find_runs(words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and smallest period of every maximal run, in order of begin and period."""
    none = (np.empty(0, np.int64),) * 3
    symbol, low, middle, high = derivations(words, owner)
    large = high - low >= LEAST_WORDS
    symbol, low, middle, high = symbol[large], low[large], middle[large], high[large]
    if not len(symbol):
        return none
    # Each symbol is searched where it stands first.
    symbol, once, place = np.unique(symbol, return_index=True, return_inverse=True)
    _, pairs = np.unique(words[:-1].astype(np.int64) << 32 | words[1:], return_inverse=True)
    text, found = Stretches(words), []
    for node, left, right in _repeated_places(pairs, middle[once], low[once], high[once]):
        begin = left - text.agreeing(left, right, left - low[once][node], back=True)
        end = right + text.agreeing(left, right, high[once][node] - right)
        good = end - begin >= np.maximum(LEAST_WORDS, REPEATS * (right - left))
        found.append(np.stack([node, begin - low[once][node], end - low[once][node], right - left])[:, good])
    found = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.empty((4, 0), np.int64)
    if not found.shape[1]:
        return none
    # From each symbol to all places where it stands.
    held = np.bincount(found[0], minlength=len(symbol))
    at = np.flatnonzero(held[place])
    n = held[place[at]]
    which = np.repeat((np.cumsum(held) - held)[place[at]] - np.cumsum(n) + n, n) + np.arange(n.sum())
    base = np.repeat(low[at], n)
    begin, end, period = base + found[1][which], base + found[2][which], found[3][which]
    # Stretches of one period that share a period's length are one.
    order = np.lexsort((begin, period))
    begin, end, period = begin[order], end[order], period[order]
    reach = np.maximum.accumulate(end + period * (len(words) + 1)) - period * (len(words) + 1)
    new = np.ones(len(begin), bool)
    new[1:] = (period[1:] != period[:-1]) | (begin[1:] > reach[:-1] - period[1:])
    first = np.flatnonzero(new)
    begin, period, end = begin[first], period[first], np.maximum.reduceat(end, first)
    # The same stretch has multiples of its period too; the smallest counts.
    order = np.lexsort((period, end, begin))
    begin, end, period = begin[order], end[order], period[order]
    own = np.ones(len(begin), bool)
    own[1:] = (begin[1:] != begin[:-1]) | (end[1:] != end[:-1])
    begin, end, period = begin[own], end[own], period[own]
    order = np.lexsort((period, begin))
    return begin[order], end[order], period[order]


def _offsets(owner: np.ndarray, texts: int) -> pa.Array:
    """Where each text's items begin in an array sorted by text, with the end."""
    return pa.array(np.searchsorted(owner, np.arange(texts + 1)).astype(np.int32))


def _with_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in pieces(batch, "text"):
            split = pc.ascii_split_whitespace(pc.fill_null(part.column("text"), ""))
            words, real = split.flatten(), pc.greater(pc.binary_length(split.flatten()), 0)
            owner = np.repeat(np.arange(len(split)), np.diff(split.offsets.to_numpy()))[real.to_numpy(zero_copy_only=False)]
            words = words.filter(real)
            edges = np.searchsorted(owner, np.arange(len(split) + 1))
            begin, end, period = find_runs(words.dictionary_encode().indices.to_numpy(), owner)
            # Words after a run's first period go.
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, begin + period, 1)
            np.add.at(change, end, -1)
            kept = np.cumsum(change)[:-1] == 0
            left = pa.ListArray.from_arrays(_offsets(owner[kept], len(split)), words.filter(pa.array(kept)))
            runs = pa.StructArray.from_arrays([pa.array(c) for c in (begin - edges[owner[begin]], end - begin, period)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"), pa.array(np.diff(edges)),
                    pa.ListArray.from_arrays(_offsets(owner[begin], len(split)), runs), pc.binary_join(left, " "),
                ],
                ["doc_id", "n_words", "runs", "collapsed"],
            )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Find the runs of every whole text, and the text without their repetitions.

    Words are what stands between spaces and the controls tab to carriage return, compared
    exactly.  A run is a stretch of at least six words that holds its smallest period four
    times or more and that no neighbouring word extends.  Returns one row per document, in
    any order: doc_id, n_words, runs (start from 0, length and period, by start and then
    period) and collapsed, the words joined by single spaces, without those that some run
    contains after its first period.  Null and empty texts have no words; null and repeated
    doc_ids are rows like others, and columns other than doc_id and text are not read.
    """
    texts = docs.select("doc_id", F.col("text").cast("string"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        _with_runs, f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )


def run_report(docs: DataFrame) -> DataFrame:
    """Every document's number of runs, its longest one, and digests of all runs and of the text without repetitions."""
    # The longest run; of equal ones the first, and then the shortest period.
    best = F.array_max(F.expr("transform(runs, r -> struct(r.length, -r.start AS start, -r.period AS period))"))
    lines = F.array_join(F.expr("transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n'))"), "")
    return periodic_runs(docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), "best.length",
        (-F.col("best.period")).alias("period"), F.expr("(1000 * best.length) div (-best.period)").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
