"""Quality rules: a table of thresholds compiled into one projection of built-in expressions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelake.llm.common import WHITE, WHITE_CLASS, read_table

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that for it with as was on are be this by from or an "
    "der die das und in den von zu mit ist im des nicht ein eine auf für dem sich "
    "le la les de des et en un une du que est pour dans qui par sur au plus "
    "el los las y del se por con una su para es al lo como"
)


@dataclass(frozen=True)
class Rule:
    """Keep a document only while ``low <= measure <= high``; ``measure`` is SQL over the measured columns.

    Divide with ``try_divide``, so that a document without words has no value instead of stopping the job.
    """

    name: str
    measure: str
    low: float = float("-inf")
    high: float = float("inf")


#: For texts in English, German, French and Spanish: clean text in a language that shares few of the stop words breaks that rule.
#: The measures of a document without words are NULL, and a NULL measure fails no rule; the length rule drops it.
RULES = (
    Rule("length", "n_words", low=50),
    Rule("repeated_words", "try_divide(100 * n_repeat_words, n_words)", high=50),
    Rule("word_length", "try_divide(word_chars, n_words)", low=2, high=15),
    Rule("symbols", "try_divide(n_symbols, n_words)", high=0.1),
    Rule("stop_words", "try_divide(n_stop_words, n_words)", low=0.03),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", high=0.4),
)


def measure(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with the counts that the rules use, in columns that replace any of the same name.

    n_words, word_chars, n_symbols, n_lines (lines with a word), n_dup_lines
    (such lines equal to an earlier one), n_stop_words and n_repeat_words
    (words inside a three-word window that occurs twice or more). NULL text
    counts as empty, and every count is then 0.
    """
    # The caller's columns travel as one, so that none of their names can clash.
    taken = df.columns
    df = df.select(F.struct(*[F.col(f"`{c}`") for c in taken]).alias("_row"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    whole = F.col("_text")
    df = df.withColumns({
        "_words": F.filter(F.split(whole, f"{WHITE_CLASS}+"), lambda w: w != ""),
        "_lines": F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != ""),
        "n_symbols": F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("long"),
    })
    stop = F.array(*[F.lit(w) for w in dict.fromkeys(STOP_WORDS.split())])
    df = df.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_stop_words": F.size(F.filter("_words", lambda w: F.array_contains(stop, F.lower(w)))).cast("long"),
        "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
    })
    df = df.withColumn("_windows", _sorted_windows(F.col("_hashes")))
    df = df.withColumn("n_repeat_words", _covered(F.col("_windows")).cast("long"))
    counts = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_stop_words", "n_repeat_words"]
    return df.select(*[F.col("_row").getField(c).alias(c) for c in taken if c not in counts], *counts)


def _sorted_windows(words: Column) -> Column:
    """(hash, position) of every three-word window, sorted so that equal windows are neighbours."""
    n = F.greatest(F.size(words) - 2, F.lit(0))
    pair = F.zip_with(F.slice(words, 1, n), F.slice(words, 2, n), lambda a, b: F.xxhash64(a, b))
    triple = F.zip_with(pair, F.slice(words, 3, n), lambda a, b: F.xxhash64(a, b))
    return F.sort_array(F.transform(triple, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))


def _covered(windows: Column) -> Column:
    """How many words lie in a window that has an equal neighbour."""
    n = F.greatest(F.size(windows) - 1, F.lit(0))
    twins = F.zip_with(F.slice(windows, 1, n), F.slice(windows, 2, n), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    starts = F.array_distinct(F.flatten(F.filter(twins, lambda x: x.isNotNull())))
    return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))))


def failures(rules: tuple[Rule, ...] = RULES) -> Column:
    """The names of the rules that a measured document breaks, as one expression."""
    broken = []
    for r in rules:
        value = F.expr(f"double({r.measure})")
        broken.append(F.when((value < r.low) | (value > r.high), F.lit(r.name)))
    return F.filter(F.array(*broken), lambda x: x.isNotNull())


def quality_filter(df: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``df`` with its measures, ``failed`` (names of broken rules) and ``kept`` (none broken).

    The default rules are for English, German, French and Spanish. For other
    languages pass ``rules`` without the one named ``stop_words``.
    """
    return measure(df, text).withColumn("failed", failures(rules)).withColumn("kept", F.size("failed") == 0)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by the rule table.

    ``base_failed`` marks texts of under 50 words or with over half of their
    words in repeated three-word windows; ``kept`` needs all other rules too.
    """
    judged = quality_filter(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.array(F.lit("length"), F.lit("repeated_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.arrays_overlap("failed", base).alias("base_failed"), "kept", "n_stop_words", "failed",
    )
