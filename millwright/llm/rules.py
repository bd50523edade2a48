"""Quality rules: a table of thresholds, evaluated as one Spark projection.

Each rule names a measure of a text and the range it must lie in.  The table
compiles to plain column expressions, so texts never leave the JVM and need no
shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.sources.tables import read_table

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

# Frequent function words of English, French, Spanish and German.
STOP_WORDS = (
    "the", "of", "and", "to", "a", "in", "is", "that", "it", "for", "with", "was", "are", "on",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "que", "qui", "est", "dans", "pour",
    "el", "los", "las", "y", "en", "se", "del", "no", "por", "con", "para", "es",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "im", "ist", "ein", "eine", "sich", "auf",
)


class Rule(NamedTuple):
    """A text fails when ``measure`` lies under ``least`` or over ``most``."""

    measure: str
    least: float | None = None
    most: float | None = None


# Rules that always apply, then those of the usual verdict.
BASE_RULES = (Rule("n_words", least=50), Rule("repeat_word_ratio", most=0.5))
RULES = (
    Rule("mean_word_chars", least=2, most=15),
    Rule("symbol_ratio", most=0.1),
    Rule("stop_word_ratio", least=0.05),
    Rule("dup_line_ratio", most=0.5),
)


def _counts(text: Column) -> list[dict[str, Column]]:
    """Measures in steps; each step reads the columns of those before it."""
    trimmed = F.btrim(text, F.lit(SPACE))
    windows = F.slice("words", F.lit(1), F.greatest(F.size("words") - 2, F.lit(0)))
    placed = F.sort_array(F.transform("grams", lambda gram, i: F.struct(gram.alias("gram"), i.alias("at"))))
    same = lambda x, j: F.coalesce(F.get("placed", j)["gram"] == x["gram"], F.lit(False))
    twice = F.filter("placed", lambda x, i: same(x, i - 1) | same(x, i + 1))
    covered = F.transform("twice", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("twice", i + 1) - at, F.lit(3))))
    return [
        {
            "words": F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t\n\x0B\f\r]+")),
            "lines": F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != ""),
            "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long"),
        },
        {
            "n_words": F.size("words").cast("long"),
            "word_chars": F.length(F.array_join("words", "")).cast("long"),
            "n_lines": F.size("lines").cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
            "n_stop_words": F.size(F.filter("words", lambda w: w.isin(*STOP_WORDS))).cast("long"),
            "grams": F.transform(windows, lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))),
        },
        # Most texts repeat no window, and only the others need theirs in order.
        {"placed": F.when(F.size(F.array_distinct("grams")) < F.size("grams"), placed)},
        {"twice": F.sort_array(F.transform(twice, lambda x: x["at"]))},
        {"n_repeat_words": F.coalesce(F.aggregate(covered, F.lit(0), lambda total, x: total + x), F.lit(0)).cast("long")},
    ]


def _ratios() -> dict[str, Column]:
    per = lambda top, bottom: F.coalesce(F.try_divide(F.col(top), F.col(bottom)), F.lit(0.0))
    return {
        "mean_word_chars": per("word_chars", "n_words"),
        "symbol_ratio": per("n_symbols", "n_words"),
        "stop_word_ratio": per("n_stop_words", "n_words"),
        "dup_line_ratio": per("n_dup_lines", "n_lines"),
        "repeat_word_ratio": per("n_repeat_words", "n_words"),
    }


def failing(rules: tuple[Rule, ...]) -> Column:
    """Names of the measures out of range, as one expression over their columns."""
    out = []
    for rule in rules:
        value = F.col(rule.measure)
        broken = F.lit(False)
        if rule.least is not None:
            broken = broken | (value < rule.least)
        if rule.most is not None:
            broken = broken | (value > rule.most)
        out.append(F.when(broken, F.lit(rule.measure)))
    return F.array_compact(F.array(*out)) if out else F.array().cast("array<string>")


def rate_quality(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add a struct column ``quality`` with the measures and the verdict of each row.

    ``quality.failed`` lists the broken rules and ``quality.kept`` is true where
    there are none.  A null or empty text has no words and so fails on length.
    Other columns of ``docs`` stay as they are, except one named ``quality``,
    which is replaced; repeated rows are rated alike.

    Words are runs of anything but the space and the control characters 9 to
    13.  ``n_repeat_words`` counts the words that lie in a window of three words
    found at least twice in the text; windows are compared by a 64-bit hash.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c != "quality"]
    rows = docs.select(F.struct(*kept).alias("row"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    for step in _counts(F.col("text")):
        rows = rows.select("*", *(c.alias(name) for name, c in step.items()))
    rows = rows.select("*", *(c.alias(name) for name, c in _ratios().items()))
    rows = rows.select("*", failing(BASE_RULES).alias("base"), failing(rules).alias("more"))
    measures = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", *_ratios())
    verdict = F.struct(
        *measures,
        (F.size("base") > 0).alias("base_failed"),
        F.concat("base", "more").alias("failed"),
        (F.size("base") + F.size("more") == 0).alias("kept"),
    )
    # A filter on the verdict stays above explode(); pushed below, it would repeat the measures' expressions.
    return rows.select("row.*", F.explode(F.array(verdict)).alias("quality"))


def keep_good(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` that break no rule, with their columns unchanged.

    Null and empty texts go, since they are too short.  Repeated rows stay or go together.
    """
    inner = docs.select(F.struct("*").alias("document"), F.col(f"`{text}`").alias("text"))
    return rate_quality(inner, "text", rules).where("quality.kept").select("document.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate every document; one row each, with its counts and the verdict."""
    rated = rate_quality(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed")
    return rated.select("doc_id", *(F.col("quality")[n].alias(n) for n in names))
