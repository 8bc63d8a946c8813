"""Quality rules: a table of thresholds compiled into one projection, without user functions."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonframe.llm.texts import SPACE, WORD

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "with", "on", "was", "be", "this", "are", "from",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "des", "ein", "eine", "sich", "auf", "für",
    "le", "la", "les", "de", "des", "et", "un", "une", "du", "que", "pour", "dans", "en", "est", "par",
    "el", "los", "las", "y", "que", "del", "se", "una", "por", "con", "no", "su", "para", "es", "al",
)


class Rule(NamedTuple):
    """A text passes if ``low <= measure <= high``; None leaves a side open."""

    measure: str
    low: float | None = None
    high: float | None = None


#: A text without natural sentences fails at least one of these by a wide margin. The stop-word
#: ratio counts one word more than the text has, so texts under 50 words pass without any.
RULES = (
    Rule("mean_word_chars", 2, 15),
    Rule("symbols_per_word", None, 0.3),
    Rule("shouts_per_word", None, 0.3),
    Rule("stop_word_ratio", 0.02, None),
    Rule("dup_line_ratio", None, 0.5),
)


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def _once(docs: DataFrame, **columns: Column) -> DataFrame:
    """doc_id and the columns, each computed once a row.

    A later filter would otherwise be pushed down with a copy of the expressions inside it, and word
    lists copied into a lambda are split anew for every element.
    """
    return docs.select("doc_id", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def _windows(words: Column, n: Column, width: int, join: Callable[..., Column]) -> Column:
    """``join`` of every run of ``width`` words, in order."""
    starts = F.when(n >= width, F.sequence(F.lit(1), n - (width - 1))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: join(*[F.element_at(words, i + k) for k in range(width)]))


def _covered(windows: Column, width: int) -> Column:
    """Words covered by windows that occur more than once.

    Sorting (window, place) puts equal windows side by side; the places of those are put back in
    order, and each adds the words that the one before it did not cover.
    """

    def twins(rows: Column) -> Column:
        def twin(x: Column, j: Column) -> Column:
            before, after = F.get(rows, j - 1)["w"], F.get(rows, j + 1)["w"]
            return F.coalesce(before == x["w"], F.lit(False)) | F.coalesce(after == x["w"], F.lit(False))

        return F.array_sort(F.transform(F.filter(rows, twin), lambda x: x["i"]))

    ordered = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    return F.aggregate(
        F.transform(F.array(ordered), twins)[0],
        F.struct(F.lit(-width).alias("last"), F.lit(0).alias("n")),
        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(width), i - a["last"])).alias("n")),
        lambda a: a["n"],
    )


def measure_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measures of every whole text and the verdict of the rules, one row per document.

    Returns doc_id, n_words, word_chars, n_symbols (of ``#*$%&|<>``), n_dup_lines (lines with a word
    that equal an earlier line), n_repeat_words (words in 5-word windows that the text has twice or
    more), base_failed (under 10 words, or over a fifth of them repeated), the ratios named in
    ``RULES``, failed_rules and kept.

    A null or empty text has no words and fails the base rule. Repeated rows are judged each by
    itself; other columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    split = _once(
        docs,
        text=text,
        words=F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
        lines=F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD[:-1])),
    )
    n, words = F.size("words"), F.col("words")
    hashed = split.select("*", _windows(words, n, 5, F.xxhash64).alias("hashes"))
    repeats = F.size(F.array_distinct("hashes")) < F.size("hashes")
    repeated = _covered(_windows(words, n, 5, lambda *w: F.concat_ws(" ", *w)), 5)
    counts = _once(
        hashed,
        n_words=n.cast("long"),
        word_chars=F.length(F.regexp_replace("text", f"{SPACE}+", "")).cast("long"),
        n_symbols=F.length(F.regexp_replace("text", "[^#*$%&|<>]+", "")).cast("long"),
        n_dup_lines=(F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        n_repeat_words=F.when(repeats, repeated).otherwise(F.lit(0)).cast("long"),
        n_lines=F.size("lines"),
        n_shouts=F.length(F.regexp_replace("text", "[^!?]+", "")),
        n_stop_words=F.size(F.filter(words, lambda w: F.lower(w).isin(*sorted(set(STOP_WORDS))))),
    )
    ratios = {
        "mean_word_chars": _ratio(F.col("word_chars"), F.col("n_words")),
        "symbols_per_word": _ratio(F.col("n_symbols"), F.col("n_words")),
        "shouts_per_word": _ratio(F.col("n_shouts"), F.col("n_words")),
        "stop_word_ratio": _ratio(F.col("n_stop_words") + 1, F.col("n_words")),
        "dup_line_ratio": _ratio(F.col("n_dup_lines"), F.col("n_lines")),
    }
    failed = [
        F.when(~ratios[r.measure].between(float("-inf") if r.low is None else r.low, float("inf") if r.high is None else r.high), r.measure)
        for r in rules
    ]
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return counts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"),
        *[ratio.alias(name) for name, ratio in ratios.items()],
        F.array_compact(F.array(*failed)).alias("failed_rules"),
    ).withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
