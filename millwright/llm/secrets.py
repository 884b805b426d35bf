"""Secret scans: known credential shapes, and strings of high entropy.

A candidate string is suspicious if the Shannon entropy of some window of its characters
reaches the threshold of its character class. The window slides one character at a time
and updates its counts; placeholders and other harmless strings are on an allow list. All
of it runs on built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.llm.batches import spare_name

#: Kinds of known shape: pattern, the group that is measured and its least length.
SHAPES = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
WINDOW = 20
#: A whole run of these characters that has a digit in it.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{20,}+"
#: Least entropy in bits per character of a window, by character class: the first that fits a
#: whole string counts. Fewer characters to draw from give a random key less entropy.
CLASS_BITS = {"^(?i:[0-9a-f]+)$": 3.0, "^([0-9a-z]+|[0-9A-Z]+)$": 3.3, "": 3.8}
#: Numbers, UUIDs, alphabets and placeholders.
ALLOWED = (
    r"(?i)^[0-9_/+-]+$|^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$"
    r"|0123456789|abcdefghij|example|placeholder|xxxxxx"
)
REPLACEMENT = "<SECRET>"
#: Texts are cut into blocks of this many characters before masking.
BLOCK = 1000


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body or a loop in it reads it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each value combined with all before it, as in a running total.

    Every step combines a value with the one twice as far back as the step before did, so n
    values take log2(n) passes.
    """

    def step(seen: Column, k: Column) -> Column:
        back = F.pow(F.lit(2), k).cast("int")
        return F.transform(seen, lambda v, i: F.when(i >= back, combine(v, F.get(seen, i - back))).otherwise(v))

    passes = F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int")
    return F.aggregate(F.slice(F.sequence(F.lit(0), passes), F.lit(1), passes), values, step)


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Start, end and ``group`` of every match, leftmost first and without overlaps.

    Ends are running totals of the lengths of the matches and of the text between them. Texts
    without a match cost one scan.
    """
    found = F.zip_with(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)),
        lambda whole, part: F.struct(F.length(whole).alias("size"), part.alias("part")),
    )
    gaps = F.transform(F.split(text, pattern, -1), lambda g: F.length(g))

    def place(all_: Column) -> Column:
        steps = F.transform(all_["found"], lambda m, i: m["size"] + F.get(all_["gaps"], i))
        return F.zip_with(
            all_["found"],
            bound(steps, lambda s: running(s, lambda a, b: a + b)),
            lambda m, end: F.struct((end - m["size"]).alias("start"), end.alias("end"), m["part"].alias("part")),
        )

    empty = F.array().cast("array<struct<start:int,end:int,part:string>>")
    placed = bound(F.struct(found.alias("found"), gaps.alias("gaps")), place)
    return F.when(text.rlike(pattern), placed).otherwise(empty)


def window_entropy(word: Column) -> Column:
    """The highest entropy of any ``WINDOW`` characters in a row, in bits per character.

    With n characters of counts c it is log2(n) less the sum of c * log2(c) / n; a step adds
    one character and drops one, so only their two counts change.
    """
    chars = F.split(word, "")
    steps = F.arrays_zip(chars.alias("new"), F.concat(F.array_repeat(F.lit(""), WINDOW), chars).alias("old"))

    def term(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count)).otherwise(0.0)

    def place(char: Column) -> Column:
        return F.ascii(char) - 42  # "+" is the first character of a candidate; nothing is below 1

    def count(counts: Column, char: Column) -> Column:
        return F.coalesce(F.get(counts, place(char) - 1), F.lit(0))

    def step(seen: Column, x: Column) -> Column:
        new, old = x["new"], x["old"]
        gone, come = count(seen["counts"], old), count(seen["counts"], new)
        total = (
            F.when(new == old, seen["total"])
            .when(old == "", seen["total"] + term(come + 1) - term(come))
            .otherwise(seen["total"] + term(come + 1) - term(come) + term(gone - 1) - term(gone))
        )
        counts = F.transform(
            seen["counts"],
            lambda c, i: c + (i == place(new) - 1).cast("int") - ((old != "") & (i == place(old) - 1)).cast("int"),
        )
        size = F.least(seen["size"] + 1, F.lit(WINDOW))
        return F.when(new.isNull() | (new == ""), seen).otherwise(
            F.struct(
                counts.alias("counts"),
                total.alias("total"),
                size.alias("size"),
                F.when(size == WINDOW, F.least(seen["least"], total)).otherwise(seen["least"]).alias("least"),
            )
        )

    first = F.struct(
        F.array_repeat(F.lit(0), 80).alias("counts"),
        F.lit(0.0).alias("total"),
        F.lit(0).alias("size"),
        F.lit(1e9).alias("least"),
    )
    return F.aggregate(steps, first, step, lambda seen: F.log2(F.lit(float(WINDOW))) - seen["least"] / WINDOW)


def least_entropy(word: Column) -> Column:
    """The threshold of a string's character class."""
    return F.coalesce(*(F.when(word.rlike(pattern), bits) for pattern, bits in CLASS_BITS.items()))


def find_secrets(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """Adds the secrets of each whole text: start, order of the kind, kind and end, sorted.

    Places are code points, ends exclusive. A null or empty text has none; a column already
    named ``into`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))

    def spans(found: Column, kind: str, order: int, least: int = 0) -> Column:
        return F.transform(
            F.filter(found, lambda m: F.length(m["part"]) >= least),
            lambda m: F.struct(
                m["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), m["end"].alias("end")
            ),
        )

    every = [
        spans(matches(whole, pattern, group), kind, order, least)
        for order, (kind, (pattern, group, least)) in enumerate(SHAPES.items())
    ]
    suspicious = F.filter(
        matches(whole, CANDIDATE),
        lambda m: ~m["part"].rlike(ALLOWED)
        & (window_entropy(m["part"]) >= least_entropy(m["part"])),
    )
    every.append(spans(suspicious, "entropy", len(SHAPES)))
    return docs.withColumn(into, F.array_sort(F.concat(*every)))


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def piece(blocks: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` to ``end`` of a text cut into blocks of ``BLOCK`` characters."""
    first, last = F.floor(start / BLOCK).cast("int"), F.floor((end - 1) / BLOCK).cast("int")
    parts = F.transform(
        F.sequence(first, last),
        lambda k: F.substring(
            F.get(blocks, k),
            F.greatest(start - k * BLOCK, F.lit(0)) + 1,
            F.least(end - k * BLOCK, F.lit(BLOCK)) - F.greatest(start - k * BLOCK, F.lit(0)),
        ),
    )
    return F.when(end > start, F.array_join(parts, "")).otherwise("")


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """Puts a mark in place of each secret; overlapping secrets share one. Null stays null.

    The text is cut into blocks first: a character's place in a long string is found only by
    counting from its start.
    """
    secrets = spare_name(docs, "secrets")
    found, own = find_secrets(docs, text, secrets), F.col(text)

    def masked(x: Column) -> Column:
        def before(s: Column, i: Column) -> Column:
            reached = F.when(i > 0, F.get(x["reached"], i - 1)).otherwise(0)
            kept = F.concat(piece(x["blocks"], reached, s["start"]), F.lit(REPLACEMENT))
            return F.when((i > 0) & (s["start"] < reached), "").otherwise(kept)

        rest = piece(x["blocks"], F.element_at(x["reached"], -1), x["size"])
        return F.concat(F.array_join(F.transform(x["secrets"], before), ""), rest)

    ends = F.transform(secrets, lambda s: s["end"])
    parts = F.struct(
        F.col(secrets).alias("secrets"),
        F.regexp_extract_all(own, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)).alias("blocks"),
        bound(ends, lambda e: running(e, lambda a, b: F.greatest(a, b))).alias("reached"),
        F.length(own).alias("size"),
    )
    clean = F.when(F.size(secrets) > 0, bound(parts, masked)).otherwise(own)
    return found.withColumn(text, clean).select(*docs.columns)
