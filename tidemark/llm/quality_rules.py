"""Rule-based document quality: measures and thresholds in one Spark projection.

``RULES`` is the whole policy. Each row names a measure and the range it must lie in; the
table compiles to one boolean expression, so changing the policy never changes code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.store import corpus_table

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
# Frequent function words of English, German, French and Spanish.
STOP_WORDS = ("the of and to in a is that it on for was with as be by this at are from "
              "der die und das den von zu mit sich des ist im dem nicht ein eine "
              "le la les et des en un une du que dans est pour qui sur pas "
              "el los las y se del por con una su para es al lo como").split()
# measure, lowest, highest (None: open)
RULES = (
    ("n_words", 50, None),
    ("mean_word_length", 2.5, 15.0),
    ("symbols_per_word", None, 0.1),
    ("stop_word_share", 0.02, None),
    ("repeated_line_share", None, 0.6),
    ("repeated_word_share", None, 0.5),
)


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in 3-word windows that occur twice or more in ``words``."""
    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        return _with(placed, lambda s: F.size(F.array_distinct(F.flatten(F.transform(
            F.filter(F.arrays_zip(s.alias("a"), F.slice(s, 2, F.size(s)).alias("b")),
                     lambda p: p["a"]["w"] == p["b"]["w"]),
            lambda p: F.array(*(p[k]["i"] + d for k in ("a", "b") for d in range(3))))))))

    def counted(hashes: Column) -> Column:
        n = F.size(hashes) - 2
        windows = F.transform(F.arrays_zip(F.slice(hashes, 1, n), F.slice(hashes, 2, n), F.slice(hashes, 3, n)),
                              lambda w: F.xxhash64(w))
        return _with(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))

    return F.when(F.size(words) < 4, 0).otherwise(
        _with(F.transform(words, lambda w: F.xxhash64(w)), counted))


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the measures that ``RULES`` refers to; a null text has no words.

    Columns of the same names are replaced. Shares of an empty text are 0.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    stops = [*STOP_WORDS, *(w.capitalize() for w in STOP_WORDS)]
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = _with(F.array_remove(F.split(text, SPACES), ""), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.size(F.filter(words, lambda w: w.isin(stops))).cast("long").alias("n_stop_words"),
        _repeated_words(words).cast("long").alias("n_repeat_words")))
    line_counts = _with(lines, lambda all_lines: F.struct(
        F.size(all_lines).cast("long").alias("n_lines"),
        (F.size(all_lines) - F.size(F.array_distinct(all_lines))).cast("long").alias("n_dup_lines")))
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return (docs.withColumns({
        "word_counts": counts, "line_counts": line_counts,
        "word_chars": F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long")})
        .withColumns({c: F.col(f"word_counts.{c}") for c in ("n_words", "n_stop_words", "n_repeat_words")}
                     | {c: F.col(f"line_counts.{c}") for c in ("n_lines", "n_dup_lines")})
        .drop("word_counts", "line_counts")
        .withColumns({"mean_word_length": share("word_chars", "n_words"),
                      "symbols_per_word": share("n_symbols", "n_words"),
                      "stop_word_share": share("n_stop_words", "n_words"),
                      "repeated_line_share": share("n_dup_lines", "n_lines"),
                      "repeated_word_share": share("n_repeat_words", "n_words")}))


def broken_rules(rules=RULES) -> Column:
    """The names of the measures outside their range, from columns of those names."""
    def broken(name: str, low, high) -> Column:
        outside = F.lit(False)
        if low is not None:
            outside |= F.col(name) < low
        if high is not None:
            outside |= F.col(name) > high
        return F.when(outside, F.lit(name))
    return F.array_compact(F.array(*(broken(*rule) for rule in rules)))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the folder with its counts and whether the rules keep it."""
    return (measured(corpus_table(spark, tables_dir, "documents").select("doc_id", "text"))
            .withColumn("broken", broken_rules())
            .withColumn("base_failed", (F.col("n_words") < 50)
                        | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", (~F.col("base_failed") & (F.size("broken") == 0)).alias("kept"), "broken"))
