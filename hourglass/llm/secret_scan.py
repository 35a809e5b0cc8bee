"""Secrets in text: known key forms, and strings whose characters look random.

Known forms are assignments to names such as ``token``, cloud access keys and long hex
runs.  Beyond them, every long run of key characters is a candidate: a window slides over
it, character counts are updated by the one that enters and the one that leaves, and the
highest Shannon entropy of any window is held against the threshold of the candidate's
character class.  All of it is SQL functions over the row; nothing shuffles.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.common import read

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds in the order that breaks ties: pattern, and what a match must satisfy.
KNOWN_FORMS = {
    "assign": (ASSIGN, lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: F.length(m) >= 20),
    "hex": (r"[0-9a-f]{24,}", lambda m: F.lit(True)),
}

WINDOW = 20
#: Matches of a text whose places are summed together.
BLOCK = 256
_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
_CANDIDATE = rf"[A-Za-z0-9+/_-]{{{WINDOW},}}"
#: Character class (the first that fits) and the bits per character from which a window looks random.
#: 99 of 100 random keys of ``WINDOW`` characters reach 3.34 bits with base32's alphabet and 3.64 with both cases and digits.
ENTROPY_CLASSES = (
    (r"^[0-9]+$", 9.0),  # digits alone: long numbers are no secrets
    (r"^([0-9a-f]+|[0-9A-F]+)$", 3.2),
    (r"^([a-z]+|[A-Z]+|[A-Z][a-z]+)$", 9.0),  # one case alone: long words
    (r"^([a-z0-9]+|[A-Z0-9]+)$", 3.34),
    (r"^[A-Za-z/_-]+$", 4.2),  # words joined by signs, paths
    (r"^([a-z0-9+/_-]+|[A-Z0-9+/_-]+)$", 3.9),  # numbered paths and names
    (r".", 3.64),
)
#: Candidates that match any of these are no secrets.
ALLOWED = (
    r"(?i)example|sample|placeholder|changeme|lorem|dummy",
    r"(?i)abcdefgh|01234567|12345678",
    r"(.)\1{7}",
    r"(?i)^(https?:/)?/?(www|usr|home|var|opt|static|images?|assets)/",
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
)


def window_entropy(candidate: str) -> str:
    """SQL for the highest Shannon entropy, in bits, of any ``WINDOW`` characters of a column.

    The running sum of n*log2(n) over character counts n changes only for the character
    that enters and the one that leaves.  Shorter texts and nulls give 0.
    """
    terms = "array(" + ", ".join(f"{n * log2(n) if n else 0.0}D" for n in range(WINDOW + 2)) + ")"
    places = f"transform(split({candidate}, ''), c -> instr('{_ALPHABET}', c))"
    entered = "element_at(s.counts, c + 1)"
    left = "element_at(s.counts, element_at(s.seen, 1) + 1)"
    # Before each character enters, the oldest of a full window leaves.
    leave = f"""named_struct('counts', transform(s.counts, (n, i) -> IF(i = element_at(s.seen, 1), n - 1, n)),
        'total', s.total - {terms}[{left}] + {terms}[{left} - 1], 'seen', slice(s.seen, 2, {WINDOW}), 'best', s.best)"""
    enter = f"""named_struct('counts', transform(s.counts, (n, i) -> IF(i = c, n + 1, n)),
        'total', s.total - {terms}[{entered}] + {terms}[{entered} + 1], 'seen', concat(s.seen, array(c)), 'best', s.best)"""
    keep = f"""named_struct('counts', s.counts, 'total', s.total, 'seen', s.seen,
        'best', IF(size(s.seen) = {WINDOW}, greatest(s.best, {log2(WINDOW)}D - s.total / {WINDOW}), s.best))"""
    step = f"""aggregate(array(0, 1, 2), s, (s, turn) -> CASE
        WHEN turn = 0 THEN IF(size(s.seen) = {WINDOW}, {leave}, s) WHEN turn = 1 THEN {enter} ELSE {keep} END)"""
    start = f"named_struct('counts', array_repeat(0, {len(_ALPHABET) + 1}), 'total', 0D, 'seen', CAST(array() AS ARRAY<INT>), 'best', 0D)"
    return f"coalesce(aggregate({places}, {start}, (s, c) -> {step}, s -> s.best), 0D)"


def _checked(holds: Callable[[Column], Column]) -> Callable[[Column], Column]:
    return lambda span: holds(span["match"])


def _running(numbers: str, start: str) -> str:
    """SQL for the sums of what comes before each number of a short array."""
    state = f"named_struct('at', {start}, 'sums', CAST(array() AS ARRAY<INT>))"
    return f"aggregate({numbers}, {state}, (s, x) -> named_struct('at', s.at + x, 'sums', array_append(s.sums, s.at)), s -> s.sums)"


def _touches(kind: str) -> str:
    """SQL that tells whether span ``c`` overlaps one of a kind, whose spans are in order and apart from each other.

    Halving finds the first of them that ends behind the candidate's start.
    """
    middle = "CAST((s.low + s.high) div 2 AS INT)"
    step = f"""CASE WHEN s.low >= s.high THEN s WHEN {kind}[{middle}].end > c.start
        THEN named_struct('low', s.low, 'high', {middle}) ELSE named_struct('low', {middle} + 1, 'high', s.high) END"""
    first = f"""aggregate(sequence(0, CAST(log2(size({kind}) + 1) AS INT)), named_struct('low', 0, 'high', size({kind})),
        (s, turn) -> {step}, s -> s.low)"""
    return f"(size({kind}) > 0 AND coalesce(get({kind}, {first}).start < c.end, false))"


def _spans(rows: DataFrame, kind: str, pattern: str) -> DataFrame:
    """Add ``<kind>``: the pattern's matches with start and end in code points."""
    text = F.col("text")
    rows = rows.withColumn("found", F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    # Texts between the matches give their places; only texts with a match are cut.
    rows = rows.withColumn("between", F.when(F.size("found") > 0, F.transform(F.split(text, pattern), F.length)))
    # Running sums in blocks: appending match by match would copy all earlier ones each time.  The functions
    # take arrays side by side: one that is named inside a function may be computed again for every element.
    rows = rows.withColumn("steps", F.expr("slice(zip_with(found, between, (m, gap) -> gap + length(m)), 1, size(found))"))
    rows = rows.withColumn("blocks", F.expr(f"transform(sequence(0, CAST(size(steps) div {BLOCK} AS INT)), b -> slice(steps, b * {BLOCK} + 1, {BLOCK}))"))
    before = _running("transform(blocks, b -> aggregate(b, 0, (n, x) -> n + x))", "0")
    rows = rows.withColumn("ends", F.expr(f"zip_with(flatten(zip_with(blocks, {before}, (b, first) -> {_running('b', 'first')})), steps, (a, b) -> a + b)"))
    spans = F.expr(f"zip_with(found, ends, (m, last) -> named_struct('start', last - length(m), 'end', last, 'kind', '{kind}', 'match', m))")
    none = F.expr("CAST(array() AS ARRAY<STRUCT<start: INT, end: INT, kind: STRING, match: STRING>>)")
    return rows.withColumn(kind, F.when(F.size("found") > 0, spans).otherwise(none)).drop("found", "between", "steps", "blocks", "ends")


def find_secrets(docs: DataFrame, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Find secrets in every whole text.

    Returns doc_id, ``known`` (spans of known forms) and ``random`` (further candidates that
    look random, match none of ``allowed`` and touch no known span), each an array of
    (start, end, kind, match) in text order, for every row.  Starts and ends count code
    points, ends exclusive.  Null texts count as empty and have no spans.  Columns other
    than doc_id and text are not read.
    """
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    for kind, (pattern, holds) in KNOWN_FORMS.items():
        rows = _spans(rows, kind, pattern).withColumn(kind, F.filter(kind, _checked(holds)))
    rows = _spans(rows, "entropy", _CANDIDATE).drop("text")
    order = "CASE s.kind " + " ".join(f"WHEN '{k}' THEN {i}" for i, k in enumerate(KNOWN_FORMS)) + " END"
    known = f"""transform(array_sort(transform(concat({', '.join(KNOWN_FORMS)}), s -> struct(s.start AS start, {order} AS rank, s AS span))), s -> s.span)"""
    rows = rows.withColumn("known", F.expr(known))
    apart = F.expr(f"filter(entropy, c -> NOT ({' OR '.join(map(_touches, KNOWN_FORMS))}))")
    rows = rows.withColumn("candidates", F.filter(apart, lambda s: ~F.reduce(F.array(*map(F.lit, allowed)), F.lit(False), lambda a, p: a | F.regexp_like(s["match"], p))))
    least = "CASE " + " ".join(f"WHEN s.match RLIKE r'{pattern}' THEN {bits}D" for pattern, bits in ENTROPY_CLASSES) + " END"
    return rows.select("doc_id", "known", F.expr(f"filter(candidates, s -> {least} < {log2(WINDOW)}D AND {window_entropy('s.match')} >= {least})").alias("random"))


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its number of secrets by kind and all their spans."""
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    everything = "array_sort(concat(known, random), (a, b) -> CASE WHEN a.start < b.start THEN -1 WHEN a.start > b.start THEN 1 ELSE 0 END)"
    return find_secrets(read(spark, tables_dir, "documents")).select(
        "doc_id",
        *(F.expr(f"CAST(size(filter(known, s -> s.kind = '{kind}')) AS LONG)").alias(f"n_{kind}") for kind in KNOWN_FORMS),
        F.sha2(F.expr(joined.format("known")), 256).alias("base_sha256"),
        F.expr(joined.format(everything)).alias("spans"),
    )
