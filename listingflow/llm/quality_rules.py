"""Quality rules for documents, as a short-circuit cascade of column expressions.

Each rule is an expression that is true where a document should go. On a
sample, every rule is timed and its share of rejections is counted; the rules
then run in the order of rejections per second. A document leaves at the
first rule that rejects it, so the dear rules see few documents. The order
never changes a verdict, only the work.

Words are runs of characters other than ASCII white space.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[ \t\n\x0B\f\r]+"
SYMBOLS = "#*$%&|<>"
#: Documents on which the rules are timed.
SAMPLE_DOCUMENTS = 400


def words(text: str) -> Column:
    return F.filter(F.split(F.coalesce(F.col(text), F.lit("")), SPACE), lambda w: w != "")


def count_of(characters: str, text: str) -> Column:
    """How many characters of the text are among ``characters``."""
    return F.length(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), f"[^{characters}]+", "")).cast("long")


def repeated_lines(text: str) -> tuple[Column, Column]:
    """Lines with a word that equal an earlier line, and all lines with a word."""
    lines = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda x: F.trim(F.translate(x, "\t\x0b\f\r", "    ")) != "")
    return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"), F.size(lines).cast("long")


def with_repeated_words(docs: DataFrame, words: str, into: str) -> DataFrame:
    """``docs`` with the number of words inside three-word windows that occur more than once in the document.

    Windows are compared by a 64-bit hash. Documents without a repeated
    window are settled by a set; only the others sort their windows.
    """
    grams = F.transform(F.slice(words, 1, F.size(words) - 2), lambda word, i: F.xxhash64(
        word, F.get(words, i + 1), F.get(words, i + 2)))
    hashed = docs.withColumn("_grams", F.when(F.size(words) > 3, grams).otherwise(F.array().cast("array<long>")))
    again = F.size(F.array_distinct("_grams")) < F.size("_grams")
    placed = F.sort_array(F.transform("_grams", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    sorted_ = hashed.withColumn("_sorted", F.when(again, placed))
    twice = F.filter("_sorted", lambda x, i: (x["h"] == F.get("_sorted", i + 1)["h"])
                     | (F.when(i > 0, F.get("_sorted", i - 1)["h"]) == x["h"]))
    starts = sorted_.withColumn("_starts", F.sort_array(F.transform(twice, lambda x: x["at"])))
    covered = F.aggregate("_starts", F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last")), lambda a, at: F.struct(
        (a["n"] + F.least(at - a["last"], F.lit(3))).alias("n"), at.alias("last")), lambda a: a["n"])
    return starts.withColumn(into, F.coalesce(covered, F.lit(0).cast("long"))).drop("_grams", "_sorted", "_starts")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of every whole text.

    A null text has no words. Columns of these names are replaced.
    """
    cut = docs.withColumn("_words", words(text))
    counted = cut.withColumns({
        "n_words": F.size("_words").cast("long"), "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": count_of(SYMBOLS, text), "n_dup_lines": repeated_lines(text)[0]})
    return with_repeated_words(counted, "_words", "n_repeat_words").drop("_words")


def too_short() -> Column:
    return F.col("n_words") < 50


def repetitive() -> Column:
    return 100 * F.col("n_repeat_words") > 50 * F.col("n_words")


def rules(text: str = "text") -> dict[str, Column]:
    """The cascade's rules on texts: true where a document should go; a null or empty text passes them."""
    again, lines = repeated_lines(text)
    visible = F.length(F.translate(F.coalesce(F.col(text), F.lit("")), " \t\n\x0b\f\r", ""))
    letters = F.length(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[^\p{L}]+", ""))
    return {
        "symbols": 100 * count_of(SYMBOLS, text) > 8 * visible,
        "repeated lines": (lines >= 4) & (2 * again > lines),
        "shouting": 3 * count_of("!", text) > F.size(F.split(F.coalesce(F.col(text), F.lit("")), SPACE)),
        "few letters": 2 * letters < visible,
    }


def ordered(docs: DataFrame, rules: Mapping[str, Column], sample_documents: int = SAMPLE_DOCUMENTS,
            clock: Callable[[], float] = time.perf_counter) -> list[str]:
    """Names of the rules by rejections per second on the first ``sample_documents`` rows, best first.

    ``take`` opens only as many partitions as it needs for these rows.
    """
    sample = docs.sparkSession.createDataFrame(docs.take(sample_documents), docs.schema).persist()
    sample.count()
    worth = {}
    for name, rejects in rules.items():
        trial = sample.agg(F.count_if(rejects).alias("n"))
        trial.collect()  # compiles the expression
        began = clock()
        rejected = trial.first().n
        worth[name] = (rejected + 0.5) / max(clock() - began, 1e-6)
    sample.unpersist()
    return sorted(worth, key=worth.__getitem__, reverse=True)


def rejected(rules: Mapping[str, Column], order: list[str]) -> Column:
    """True where any rule rejects; later rules are not evaluated once one has."""
    return reduce(lambda rest, name: F.when(F.coalesce(rules[name], F.lit(False)), True).otherwise(rest), reversed(order), F.lit(False))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass the length and repetition limits and the cascade, with their columns unchanged."""
    found = rules(text)
    order = ordered(docs, found)
    passed = docs.where(~rejected(found, order)).withColumn("_row", F.struct(*docs.columns)).withColumn("_cut", words(text))
    passed = passed.select("_row", "_cut").withColumn("n_words", F.size("_cut"))
    counted = with_repeated_words(passed, "_cut", "n_repeat_words")
    # A filter would be moved below the counting and repeat it; exploding a list of one or no row is not.
    return counted.select(F.explode(F.when(~(too_short() | repetitive()), F.array("_row"))).alias("_row")).select("_row.*")


def quality_report(spark, location: str) -> DataFrame:
    """Measures of every document and whether it is kept."""
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")
    found = rules()
    order = ordered(docs, found)
    failed = too_short() | repetitive()
    return measure(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                failed.alias("base_failed"), (~F.when(failed, True).otherwise(rejected(found, order))).alias("kept"))
