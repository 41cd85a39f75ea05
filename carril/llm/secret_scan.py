"""Search for secrets in texts by patterns and by tests of randomness.

Three patterns find assigned credentials, access keys and hexadecimal keys. Any other long token
is a secret when it looks like random data in its encoding. For that, a battery of tests compares
it with uniform random characters (chi-squared test of the alphabet, runs test, serial
correlation). How likely ordinary writing is to look as even is the p-value of a discovery, and a
false-discovery limit over the whole corpus, set for each class of lengths, decides.

Everything is built from SQL functions. Spans are in characters, with the end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carril.session import cut_lineage

ASSIGNED = "(?i)(password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
# kind: pattern; the order breaks ties between spans with the same start
KINDS = {"assign": ASSIGNED, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}
TOKEN = "[A-Za-z0-9+/_=-]{20,}"
_ANY = f"(?i:password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]|{TOKEN}"
# Encodings from the narrowest on: what a token may consist of, its alphabet in order, and the share of
# letters in ordinary writing that it has (1 where a token of that kind says nothing by itself).
_DIGITS, _UPPER, _LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ENCODINGS = (
    ("^[0-9]+$", _DIGITS, 1.0),
    ("^[0-9a-f]+$", _DIGITS + "abcdef", 0.3),
    ("^[0-9A-F]+$", _DIGITS + "ABCDEF", 0.3),
    ("^[A-Z2-7]+$", _UPPER + "234567", 1.0),
    ("^[a-z]+$", _LOWER, 1.0),
    ("^[0-9a-z]+$", _DIGITS + _LOWER, 1.0),
    ("^[0-9A-Za-z]+$", _DIGITS + _UPPER + _LOWER, 1.0),
    ("", _DIGITS + _UPPER + _LOWER + "+/-_", 1.0),
)
# Chance that two letters of ordinary writing are equal; for random letters of one case it is 0.038.
_TEXT_COINCIDENCE = 0.066
_SPAN = "struct<start:int,end:int,text:string>"
_LIST = 64  # matches gathered in one list


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once."""
    return F.transform(F.array(value), use)[0]


def _running(rows: Column, state: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """One value for each row: ``step`` makes it, and the next state, from the row and the state so far.

    Values are gathered in short lists first. With a single one, which every step copies, the time for
    a text would grow with the square of its matches.
    """
    def one(so_far: Column, row: Column) -> Column:
        after, value = step(so_far["state"], row)
        return F.struct(after.alias("state"), F.concat(so_far["values"], F.array(value)).cast(f"array<{kind}>").alias("values"))

    def several(rows: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(rows), F.lit(1)), F.lit(_LIST))
        start = F.struct(state.alias("state"), F.array().cast(f"array<array<{kind}>>").alias("values"))
        return F.flatten(F.aggregate(firsts, start, lambda so_far, first: _bound(
            F.aggregate(F.slice(rows, first, _LIST), F.struct(so_far["state"].alias("state"), F.array().cast(f"array<{kind}>").alias("values")), one),
            lambda part: F.struct(part["state"].alias("state"), F.concat(so_far["values"], F.array(part["values"])).alias("values"))))["values"])

    return _bound(rows, several)


def _matches(text: Column, pattern: str) -> Column:
    """Leftmost matches that don't overlap, with their places."""
    rows = F.arrays_zip(F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("text"))

    def step(at: Column, row: Column) -> tuple[Column, Column]:
        begin = at + F.length(row["before"])
        end = begin + F.coalesce(F.length(row["text"]), F.lit(0))
        return end, F.struct(begin.alias("start"), end.alias("end"), row["text"].alias("text"))

    return F.filter(_running(rows, F.lit(0), step, _SPAN), lambda span: span["text"].isNotNull())


def _apart(tokens: Column, base: Column) -> Column:
    """Places of the ``tokens`` that no span of ``base`` overlaps."""
    def places(spans: Column, is_token: bool) -> Column:
        return F.transform(spans, lambda span: F.struct(span["start"].alias("start"), span["end"].alias("end"), F.lit(is_token).alias("free")))

    def after(reached: Column, row: Column) -> tuple[Column, Column]:
        free = row["free"] & (reached <= row["start"])
        return F.when(row["free"], reached).otherwise(F.greatest(reached, row["end"])), _place(row, free, row["free"])

    def before(next_start: Column, row: Column) -> tuple[Column, Column]:
        free = row["free"] & (next_start >= row["end"])
        return F.when(row["token"], next_start).otherwise(F.least(next_start, row["start"])), _place(row, free, row["token"])

    def _place(row: Column, free: Column, token: Column) -> Column:
        return F.struct(row["start"].alias("start"), row["end"].alias("end"), free.alias("free"), token.alias("token"))

    kind = "struct<start:int,end:int,free:boolean,token:boolean>"
    ordered = F.array_sort(F.concat(places(base, False), places(tokens, True)))
    passed = _running(F.reverse(_running(ordered, F.lit(0), after, kind)), F.lit((1 << 31) - 1), before, kind)
    return F.when(F.size(tokens) > 0, F.filter(passed, lambda row: row["free"])).otherwise(F.array().cast(f"array<{kind}>"))


def _tail(z: Column) -> Column:
    """Close upper bound of the chance that a standard normal value exceeds ``z``."""
    size = F.abs(z)
    above = 4 * 0.3989422804014327 * F.exp(-size * size / 2) / (3 * size + F.sqrt(size * size + 8))
    return F.when(z >= 0, above).otherwise(1 - above)


def randomness(token: Column) -> Column:
    """Test a token of at least 20 characters: ``random`` and ``text``.

    ``random`` is the chance that random characters of the token's encoding look as irregular as
    it does in the worst of three tests, corrected for their number. ``text`` is the chance that
    ordinary writing of that length uses its alphabet as evenly.
    """
    encodings = [F.struct(F.lit(letters).alias("alphabet"), F.lit(share).alias("share")) for _, letters, share in ENCODINGS]
    encoding = encodings[-1]
    for (pattern, _, _), own in reversed(list(zip(ENCODINGS[:-1], encodings[:-1], strict=True))):
        encoding = F.when(token.rlike(pattern), own).otherwise(encoding)
    bare = F.regexp_replace(token, "=", "")
    return F.transform(F.array(F.struct(bare.alias("text"), encoding["alphabet"].alias("alphabet"), encoding["share"].alias("share"))), _tests)[0]


def _tests(token: Column) -> Column:
    n, size = F.greatest(F.length(token["text"]), F.lit(3)).cast("double"), F.length(token["alphabet"]).cast("double")
    squares = F.aggregate(F.split(token["alphabet"], ""), F.lit(0.0), lambda total, letter: total + F.pow(
        n - F.length(F.replace(token["text"], letter, F.lit(""))), F.lit(2)))
    uneven = size * squares / n - n
    by_chance = (uneven - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)
    excess = (n - 1) * (size * _TEXT_COINCIDENCE - 1)
    in_text = (size - 1 + excess - uneven) / F.sqrt(2 * (size - 1) + 4 * F.greatest(excess, F.lit(0.0)))
    # one pass over the characters: places in the alphabet from -0.5 to 0.5, changes of half, products of neighbours
    zero = F.lit(0.0)
    walk = F.aggregate(
        F.split(token["text"], ""),
        F.struct(zero.alias("last"), zero.alias("changes"), zero.alias("upper"), zero.alias("products"), zero.alias("sum"), zero.alias("squares")),
        lambda so_far, letter: F.transform(F.array((F.position(letter, token["alphabet"]) - 0.5) / size - 0.5), lambda value: F.struct(
            value.alias("last"),
            (so_far["changes"] + F.when((so_far["last"] != 0) & ((so_far["last"] > 0) != (value > 0)), 1.0).otherwise(0.0)).alias("changes"),
            (so_far["upper"] + F.when(value > 0, 1.0).otherwise(0.0)).alias("upper"),
            (so_far["products"] + so_far["last"] * value).alias("products"),
            (so_far["sum"] + value).alias("sum"), (so_far["squares"] + value * value).alias("squares")))[0])
    return F.transform(F.array(walk), lambda w: _combine(w, n, by_chance, _tail(in_text) * F.pow(token["share"], n)))[0]


def _combine(walk: Column, n: Column, by_chance: Column, in_text: Column) -> Column:
    halves = 2 * walk["upper"] * (n - walk["upper"])
    spread = F.sqrt(F.greatest(halves * (halves - n) / (n * n * (n - 1)), F.lit(0.01)))
    runs = F.abs(walk["changes"] - halves / n) / spread
    mean = walk["sum"] / n
    variance = F.greatest(walk["squares"] / n - mean * mean, F.lit(1e-6))
    serial = F.abs((walk["products"] / (n - 1) - mean * mean) / variance) * F.sqrt(n)
    worst = F.least(_tail(by_chance), 2 * _tail(runs), 2 * _tail(serial))
    return F.struct(F.least(3 * worst, F.lit(1.0)).alias("random"), in_text.alias("text"))


def scan_secrets(docs: DataFrame, false_discoveries: float = 0.01, least_random: float = 0.001) -> DataFrame:
    """Secrets in every document.

    ``docs`` needs ``doc_id`` and ``text``. Returns one row per input row: ``doc_id``, ``base`` (the
    patterns' spans) and ``spans`` (with those of kind ``random``), as arrays of ``start``, ``rank``
    (the kind's place), ``kind`` and ``end``, in that order. An assigned value has at least six
    characters. A NULL or empty text has no spans.
    """
    return _scan(docs.select("doc_id", "text"), "doc_id", false_discoveries, least_random)


def _scan(docs: DataFrame, carried: str, false_discoveries: float = 0.01, least_random: float = 0.001) -> DataFrame:
    """``base`` and ``spans`` of every row's ``text``, beside the column ``carried``."""
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")
    found = []
    for rank, (kind, pattern) in enumerate(KINDS.items()):
        spans = _matches(text, pattern)
        if kind == "assign":
            spans = F.filter(spans, lambda span: F.length(F.regexp_extract(span["text"], ASSIGNED, 2)) >= 6)
        found.append(_as_kind(spans, rank, kind))
    tokens = F.transform(_matches(text, TOKEN), lambda span: F.struct(span["start"], span["end"], randomness(span["text"]).alias("chance")))
    some = text.rlike(_ANY)
    scanned = cut_lineage(docs.select(
        carried, F.when(some, F.array_sort(F.concat(*found))).otherwise(none).alias("base"),
        F.when(some, tokens).alias("tokens")), "secrets")
    limits = _limits(scanned, false_discoveries, least_random)
    chosen = F.filter(F.coalesce("tokens", F.array().cast(scanned.schema["tokens"].dataType)), lambda token: (
        (token["chance"]["random"] >= least_random) & (_evidence(token["chance"]["text"]) >= F.coalesce(
            F.get(F.lit(limits), _length_class(token["end"] - token["start"])), F.lit(1 << 30)))))
    free = _bound(chosen, lambda tokens: _apart(tokens, F.col("base")))
    return scanned.select(carried, "base", F.array_sort(F.concat("base", _as_kind(free, len(KINDS), "random"))).alias("spans"))


def _as_kind(spans: Column, rank: int, kind: str) -> Column:
    return F.transform(spans, lambda span: F.struct(span["start"], F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), span["end"]))


def _count(kind: str) -> Column:
    return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")


_CLASSES = 8


def _length_class(length: Column) -> Column:
    """Tokens of 20 to 31 characters, 32 to 63, and so on."""
    return F.least(F.floor(F.log2(length.cast("double"))) - 4, F.lit(_CLASSES - 1)).cast("int")


def _evidence(chance: Column) -> Column:
    """Tenths of powers of ten by which a chance lies below 1, rounded down."""
    return F.floor(-10 * F.log10(F.greatest(chance, F.lit(1e-300)))).cast("int")


def _limits(scanned: DataFrame, rate: float, least_random: float) -> list[int]:
    """Least evidence per class of lengths that keeps the share of false discoveries below ``rate``.

    This is the step-up rule of Benjamini and Hochberg on counts per step of evidence; a class has
    at most 3,001 steps. Only one number per class reaches the driver.
    """
    tokens = scanned.select(F.explode("tokens").alias("token")).select(
        _length_class(F.col("token.end") - F.col("token.start")).alias("class"), _evidence(F.col("token.chance.text")).alias("evidence"))
    steps = tokens.groupBy("class", "evidence").count()
    group = Window.partitionBy("class")
    passed = F.sum("count").over(group.orderBy(F.desc("evidence")))
    rows = (steps.withColumns({"passed": passed, "all": F.sum("count").over(group)})
            .where(F.pow(F.lit(10.0), -F.col("evidence") / 10) <= rate * F.col("passed") / F.col("all"))
            .groupBy("class").agg(F.min("evidence").alias("least")).collect())
    found = {row["class"]: row["least"] for row in rows}
    return [found.get(k, 1 << 30) for k in range(_CLASSES)]


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def secrets_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents: counts per pattern and the places of all spans."""
    found = scan_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", *map(_count, KINDS), F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The documents with ``mark`` in place of every secret; all columns stay.

    Every row keeps its own spans, also where ``doc_id`` is NULL or repeated.
    """
    found = _scan(docs.select(F.struct("*").alias("doc"), "text"), "doc").select("doc.*", F.col("spans").alias("_spans"))
    text, width = F.col("text"), 4  # bytes of a character in UTF-32, where any place is found at once

    def clean(raw: Column) -> Column:
        def cut(begin: Column, end: Column) -> Column:
            return F.decode(F.substring(raw, width * begin + 1, width * (end - begin)), "UTF-32")

        # copy what lies between spans; a span that begins inside the one before adds no mark
        pieces = _running(F.col("_spans"), F.lit(0), lambda at, span: (
            F.greatest(at, span["end"]),
            F.when(span["start"] >= at, F.concat(cut(at, span["start"]), F.lit(mark))).otherwise("")), "string")
        return F.concat(F.array_join(pieces, ""), cut(F.array_max("_spans.end"), F.length(text)))

    return found.withColumn("text", F.when(F.size("_spans") > 0, _bound(F.encode(text, "UTF-32"), clean)).otherwise(text)).select(docs.columns)
