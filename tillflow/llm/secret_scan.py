"""Finding and hiding secrets in text with Spark's own string functions.

Known formats are found by pattern.  Other keys and passwords are found by how
evenly they use their characters: a window slides over each candidate string, and
the Shannon entropy of its characters is kept up to date from two character counts
per step.  Strings on the allow list, such as words and identifiers, are left alone.

Time grows in proportion to a text's length and to its number of secrets: arrays that a fold builds are built in
blocks, since each step copies what it adds to, and long strings are cut once, since finding a place in one means
walking there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.columns import read

#: Kind of secret: pattern, the group whose length counts, and the least length.
FORMATS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Character class: its strings of at least one window, and the least entropy of a window in bits.
CLASSES = {"hex_entropy": ("[0-9a-f]{20,}", 3.0), "base64_entropy": ("[A-Za-z0-9+/]{20,}", 3.8)}
WINDOW = 20
#: A part of a path that reads as words or a number: shorter than a window, with capitals only where words begin or throughout.
PART = r"(?![A-Za-z0-9]{20})(([A-Z]?[a-z]+([A-Z][a-z]+)*|[A-Z]+)[0-9]*|[0-9]+)"
#: Strings that are no secrets however mixed they look: words, numbers, paths of words, runs of the alphabet, placeholders.
ALLOWED = rf"^[A-Za-z]+$|^[0-9]+$|^/?({PART}/)++({PART})?$|(?i)abcdefgh|12345678|example|placeholder"

SPAN = "struct<start:int,end:int,kind:string>"


#: Results of a fold that are gathered before they join the others, and characters of a text in one piece.
BLOCK, PIECE = 256, 4096


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value worked out once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running(values: Column, zero: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The state after each element of an array, when ``step(state, element)`` gives the next one from ``zero`` on."""

    def fold(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values), F.lit(BLOCK))
        add = lambda states, value: F.concat(states, F.array(step(F.element_at(states, -1), value)))
        whole = lambda done, at: F.concat(
            done, F.array(F.aggregate(F.slice(values, at, BLOCK), F.array(F.element_at(F.element_at(done, -1), -1)), add))
        )
        blocks = F.aggregate(starts, F.array(F.array(zero)), whole)
        # Each block begins with the state before it.
        return F.flatten(F.transform(blocks, lambda block: F.slice(block, 2, BLOCK)))

    return _let(values, lambda x: F.when(F.size(x) > 0, fold(x)).otherwise(F.slice(F.array(zero), 2, 1)))


def _matches(text: Column, pattern: str) -> Column:
    """``(start, end, match)`` of the pattern's matches, in code points: the texts between matches give their places."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"))
    state = lambda start, match: F.struct(start.alias("start"), (start + F.coalesce(F.length(match), F.lit(0))).alias("end"), match.alias("match"))
    places = running(pairs, state(F.lit(0), F.lit(None).cast("string")), lambda last, pair: state(last["end"] + F.length(pair["gap"]), pair["match"]))
    return F.filter(places, lambda x: x["match"].isNotNull())


def _count(window: Column, char: Column) -> Column:
    return F.length(window) - F.length(F.replace(window, char, F.lit("")))


def _weight(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))


def highest_entropy(string: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of any ``window`` characters in a row of an ASCII string.

    The entropy is ``log2(window) - sum(n * log2(n)) / window`` over the counts ``n`` of each
    character.  A step changes the counts of the character that leaves and the one that enters.
    """
    start = F.struct(F.lit("").alias("last"), F.lit(0.0).alias("sum"), F.lit(float(window**2)).alias("least"))

    def step(state: Column, char: Column) -> Column:
        full = F.length(state["last"]) == window
        kept = F.when(full, F.substring(state["last"], 2, window)).otherwise(state["last"])
        leaves, enters = _count(state["last"], F.substring(state["last"], 1, 1)), _count(kept, char)
        gone = F.when(full, _weight(leaves) - _weight(leaves - 1)).otherwise(F.lit(0.0))
        total = state["sum"] - gone + _weight(enters + 1) - _weight(enters)
        least = F.when(F.length(kept) == window - 1, F.least(state["least"], total)).otherwise(state["least"])
        return F.struct(F.concat(kept, char).alias("last"), total.alias("sum"), least.alias("least"))

    chars = F.regexp_extract_all(string, F.lit("."), F.lit(0))
    return F.aggregate(chars, start, step, lambda state: F.log2(F.lit(float(window))) - state["least"] / window)


def _spans(found: Column, kind: str) -> Column:
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), F.lit(kind).alias("kind")))


def secret_spans(text: Column) -> Column:
    """All secrets of a text as ``array<struct<start,end,kind>>``: code points, end exclusive, in text order.

    A string found by its entropy is left out where it overlaps one of a known format.
    Null and empty texts have none.
    """
    none = F.array().cast(f"array<{SPAN}>")
    known = []
    for kind, (pattern, group, least) in FORMATS.items():
        found = _matches(text, pattern)
        if group:
            values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
            pairs = F.filter(F.arrays_zip(found.alias("found"), values.alias("value")), lambda x: F.length(x["value"]) >= least)
            found = F.transform(pairs, lambda x: x["found"])
        else:
            found = F.filter(found, lambda x: F.length(x["match"]) >= least)
        known.append(F.when(text.rlike(pattern), _spans(found, kind)).otherwise(none))
    mixed = []
    for kind, (pattern, least) in CLASSES.items():
        found = F.filter(_matches(text, pattern), lambda x: ~x["match"].rlike(ALLOWED))
        found = F.filter(found, lambda x: highest_entropy(x["match"]) >= least)
        mixed.append(F.when(text.rlike(pattern), _spans(found, kind)).otherwise(none))
    return _settled(F.array(F.concat(*known), *mixed))


def _settled(nested: Column) -> Column:
    """The known spans, and those of each class that overlap none before them, by start, then kind."""
    order = F.create_map(*(F.lit(x) for i, kind in enumerate([*FORMATS, *CLASSES]) for x in (kind, i)))

    def add(spans: Column, more: Column) -> Column:
        tagged = lambda found, new: F.transform(found, lambda s: F.struct(s["start"], F.lit(new).alias("new"), s["end"], s["kind"]))
        ordered = F.sort_array(F.concat(tagged(spans, 1), tagged(more, 2)))
        # From the left, how far older spans reach; from the right, where the next one starts.
        zero = F.struct(F.lit(0).alias("reach"), F.lit(None).cast("struct<start:int,new:int,end:int,kind:string>").alias("span"))
        old = lambda span: span["new"] == 1
        left = running(ordered, zero, lambda last, s: F.struct(F.when(old(s), F.greatest(last["reach"], s["end"])).otherwise(last["reach"]).alias("reach"), s.alias("span")))
        zero = F.struct(F.lit(2**31 - 1).alias("next"), F.lit(True).alias("free"), zero["span"].alias("span"))
        right = running(F.reverse(left), zero, lambda last, x: F.struct(
            F.when(old(x["span"]), x["span"]["start"]).otherwise(last["next"]).alias("next"),
            (old(x["span"]) | ((x["reach"] <= x["span"]["start"]) & (x["span"]["end"] <= last["next"]))).alias("free"),
            x["span"].alias("span"),
        ))
        return F.transform(F.filter(right, lambda x: x["free"]), lambda x: F.struct(*(x["span"][name].alias(name) for name in ("start", "end", "kind"))))

    spans = F.aggregate(nested, F.array().cast(f"array<{SPAN}>"), lambda a, b: F.when(F.size(a) == 0, b).when(F.size(b) == 0, a).otherwise(add(a, b)))
    keyed = F.transform(spans, lambda s: F.struct(s["start"], order[s["kind"]].alias("order"), s["end"], s["kind"]))
    return F.transform(F.sort_array(keyed), lambda s: F.struct(s["start"], s["end"], s["kind"]))


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``mark``."""

    def part(pieces: Column, start: Column, end: Column) -> Column:
        """The text from ``start`` to ``end``, of which only the pieces at both ends are walked through."""
        first, last, at = (start / PIECE).cast("int"), (end / PIECE).cast("int"), start % PIECE + 1
        piece = lambda i: F.coalesce(F.get(pieces, i), F.lit(""))
        across = F.concat(F.substring(piece(first), at, F.lit(PIECE)), F.array_join(F.slice(pieces, first + 2, F.greatest(last - first - 1, F.lit(0))), ""), F.substring(piece(last), F.lit(1), end % PIECE))
        return F.when(first == last, F.substring(piece(first), at, end - start)).otherwise(across)

    def replaced(pieces: Column) -> Column:
        state = lambda before, start, reach: F.struct(before.alias("before"), start.alias("start"), reach.alias("reach"))
        runs = running(spans, state(F.lit(0), F.lit(0), F.lit(0)), lambda last, s: state(last["reach"], s["start"], F.greatest(last["reach"], s["end"])))
        shown = lambda x: F.when(x["start"] >= x["before"], F.concat(part(pieces, x["before"], x["start"]), F.lit(mark))).otherwise("")
        rest = lambda runs: F.concat(F.array_join(F.transform(runs, shown), ""), part(pieces, F.element_at(runs, -1)["reach"], F.length(text)))
        return _let(runs, rest)

    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    return F.when(F.size(spans) > 0, _let(pieces, replaced)).otherwise(text)


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced by ``mark``; every row and every other column stays.

    Null and empty texts are unchanged.
    """
    found = docs.select(F.struct("*").alias("doc"), secret_spans(F.col("text")).alias("spans"))
    return found.select(F.col("doc").withField("text", redacted(F.col("doc.text"), F.col("spans"), mark)).alias("doc")).select("doc.*")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: secrets of each known format, a digest of their places, and the places of all secrets."""
    found = read(spark, data_dir, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))
    known = F.filter("found", lambda s: s["kind"].isin(*FORMATS))
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, FORMATS), F.sha2(told(known), 256).alias("base_sha256"), told(F.col("found")).alias("spans"))
