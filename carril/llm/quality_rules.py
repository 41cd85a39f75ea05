"""Quality rules whose thresholds keep the share of wrongly rejected documents under control.

All rules share one score: how far the worst measure of a document goes, relative to that
measure's limit. Each stratum has one cutoff of the score, chosen on labelled documents. A cutoff
is admissible when an exact binomial test shows, at a confidence corrected for the number of
strata, that it rejects no more than the allowed share of good documents. Of the admissible
cutoffs, the one that gains most is taken. The score doesn't depend on the labels and a lower
cutoff rejects all that a higher one does, so the number of cutoffs needs no correction.

The test needs a number of good labels: at 2 percent and an error of 5 percent 149 for one stratum
and 217 for each of four. Strata with fewer have no cutoff, and only the base rules hold there.

Measures, tests and verdicts are built-in SQL functions throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carril.session import cut_lineage

_SPACES = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"
_SPAN = 8  # words of a window that counts as repeated
# Per rule, a measure in thousandths of its limit; higher is worse.
RULES = {
    "symbols": "50000 * n_symbols / word_chars",  # 2 in 100 characters
    "repeated_words": "10000 * n_repeat_words / (3 * n_words)",  # 30 in 100 words
    "repeated_lines": "100000 * n_dup_lines / (3 * n_words)",  # 3 in 100 words
    "long_words": "500 * word_chars / (n_words * usual_length)",  # twice the stratum's usual length
}
BASE_FAILED = "n_words < 20 or 100 * n_repeat_words > 30 * n_words"


def measure(docs: DataFrame) -> DataFrame:
    """Add counts of words, their characters, symbols, repeated lines and repeated words to ``docs``.

    ``docs`` needs ``text``; a NULL text has no words. ``n_dup_lines`` counts lines with a word that
    equal an earlier line. ``n_repeat_words`` counts words in any window of eight words that stands
    more than once in the text. Other columns stay; helper columns begin with ``_``.
    """
    text = F.coalesce("text", F.lit(""))
    bare = F.btrim(text, F.lit(_SPACES))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACES)) != "")
    rows = docs.withColumns({
        "_words": F.when(bare != "", F.split(bare, "[\\x20\\x09-\\x0D]+")).otherwise(F.array().cast("array<string>")),
        "_lines": lines,
        "word_chars": F.length(F.translate(text, _SPACES, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, _SYMBOLS, ""))).cast("long")})
    rows = rows.withColumns({
        "n_words": F.size("_words").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_hashes": F.transform("_words", lambda word: F.xxhash64(word))})
    rows = rows.withColumn("_windows", F.when(F.size("_hashes") >= _SPAN, F.transform(
        F.sequence(F.lit(0), F.size("_hashes") - _SPAN),
        lambda at: F.xxhash64(*[F.get("_hashes", at + k) for k in range(_SPAN)]))).otherwise(F.array().cast("array<bigint>")))
    # windows in the order of their hashes, only where some are equal
    rows = rows.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.array_sort(F.transform("_windows", lambda code, at: F.struct(code.alias("code"), at.alias("at"))))))
    same = F.filter("_sorted", lambda row, k: (F.get("_sorted", k - 1)["code"].eqNullSafe(row["code"]))
                    | (F.get("_sorted", k + 1)["code"].eqNullSafe(row["code"])))
    covered = F.aggregate(
        F.array_sort(F.transform(same, lambda row: row["at"])),
        F.struct(F.lit(0).alias("words"), F.lit(-_SPAN).alias("last")),
        lambda so_far, at: F.struct((so_far["words"] + F.least(F.lit(_SPAN), at - so_far["last"])).alias("words"), at.alias("last")),
        lambda so_far: so_far["words"])
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop(
        "_words", "_lines", "_hashes", "_windows", "_sorted")


def _log_factorial(n: Column) -> Column:
    """Natural logarithm of n!, exact up to 20 and by Stirling's series beyond."""
    x = n + F.lit(1.0)
    series = ((x - 0.5) * F.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x * x * x) + 1 / (1260 * F.pow(x, F.lit(5))))
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def binomial_tail(k: Column, n: Column, rate: float) -> Column:
    """Probability of ``k`` or fewer of ``n`` events at that rate, where ``k`` lies below their mean; else 1.

    Sums the terms from ``k`` downwards, each a simple multiple of the one before.
    """
    odds = rate / (1 - rate)
    first = F.exp(_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
                  + k * F.log(F.lit(rate)) + (n - k) * F.log(F.lit(1 - rate)))
    total = F.aggregate(
        F.sequence(F.lit(0).cast("long"), k.cast("long")),
        F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum")),
        lambda so_far, down: F.struct((so_far["term"] * (k - down) / ((n - k + down + 1) * F.lit(odds))).alias("term"),
                                      (so_far["sum"] + so_far["term"]).alias("sum")),
        lambda so_far: so_far["sum"])
    return F.when(k < n * rate, F.least(first * total, F.lit(1.0))).otherwise(F.lit(1.0))


def score(measured: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add ``stratum`` and ``score``, the worst measure in thousandths of its limit, to measured documents.

    Documents that the base rules reject score 0. How long words usually are is the median over
    the stratum's documents, as languages differ in it.
    """
    rows = measured.withColumn("stratum", F.coalesce(F.col(stratum).cast("string"), F.lit("")))
    usual = rows.where("n_words > 0").groupBy("stratum").agg(F.expr("percentile_approx(word_chars / n_words, 0.5)").alias("usual_length"))
    worst = F.floor(F.greatest(*map(F.expr, RULES.values())))
    return (rows.join(F.broadcast(usual), "stratum", "left")
            .withColumn("score", F.when(F.expr(BASE_FAILED), F.lit(0)).otherwise(worst)).drop("usual_length"))


def choose_cutoffs(scored: DataFrame, labels: DataFrame, false_rejections: float = 0.02,
                   error: float = 0.05, good_worth: float = 20.0) -> DataFrame:
    """Cutoff of the score in every stratum that has one: ``stratum``, ``cutoff``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; others are ignored). Beyond the base
    rules, at most ``false_rejections`` of a stratum's good documents are wrongly rejected, with
    probability 1 - ``error`` over all strata. Among the admissible cutoffs, the best has the most
    rejected bad documents less ``good_worth`` times the rejected good ones; without a gain, there
    is no cutoff. Strata with too few good labels for any test don't count in the correction.
    """
    rated = scored.where("n_words > 0").join(labels.where("quality in (0, 1)").select("doc_id", "quality").distinct(), "doc_id")
    steps = (rated.groupBy("stratum", "score")
             .agg(F.sum("quality").cast("double").alias("good"), F.sum(1 - F.col("quality")).cast("double").alias("bad")))
    strata = (steps.groupBy("stratum").agg(F.sum("good").alias("good"))
              .where(F.pow(F.lit(1 - false_rejections), F.col("good")) <= error).count())
    group = Window.partitionBy("stratum")
    above = group.orderBy("score").rowsBetween(1, Window.unboundedFollowing)
    counted = steps.withColumns({
        "all_good": F.sum("good").over(group),
        "lost": F.coalesce(F.sum("good").over(above), F.lit(0.0)),
        "caught": F.coalesce(F.sum("bad").over(above), F.lit(0.0))})
    chance = binomial_tail(F.col("lost"), F.col("all_good"), false_rejections)
    gain = F.col("caught") - good_worth * F.col("lost")
    return (counted.where((gain > 0) & (F.col("lost") < F.col("all_good") * false_rejections)).where(chance <= error / max(strata, 1))
            .groupBy("stratum").agg(F.max_by("score", F.struct(gain, F.col("score"))).alias("cutoff")))


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Measures and verdict for every document.

    ``docs`` needs ``doc_id``, ``text`` and the stratum's column. Returns ``doc_id``, the measures,
    ``base_failed`` (fewer than 20 words, or over 30 percent repeated ones) and ``kept``. Without
    enough labels for its stratum, a document is judged by the base rules alone.
    """
    measured = cut_lineage(measure(docs.select("doc_id", "text", stratum)).drop("text"), "measures")
    return _verdicts(measured, labels, stratum).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def _verdicts(measured: DataFrame, labels: DataFrame, stratum: str) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents."""
    scored = score(measured, stratum)
    beyond = F.coalesce(F.col("score") > F.col("cutoff"), F.lit(False))
    return (scored.join(F.broadcast(choose_cutoffs(scored, labels)), "stratum", "left")
            .withColumn("base_failed", F.expr(BASE_FAILED)).withColumn("kept", ~F.col("base_failed") & ~beyond))


def quality_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict for all documents, with cutoffs from the labels table."""
    return judge(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the rules keep; all columns stay.

    Every row is judged by its own text, also where ``doc_id`` is NULL or repeated.
    """
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", "text", "lang")
    measured = cut_lineage(measure(rows).drop("text"), "measures")
    return _verdicts(measured, labels, "lang").where("kept").select("doc.*")
