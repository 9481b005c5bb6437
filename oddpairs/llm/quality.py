"""Quality rules for documents: a table of thresholds, compiled into one projection.

Every measure and rule is a built-in Spark expression, so the text never leaves
the JVM and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 5  # words
NOT_SPACE = r"[^\x20\x09-\x0D]"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that it for on was be with as by this "
    "der die das und ist von zu den mit für auf ein eine nicht im "
    "le la les de des et un une en est que qui dans pour au du "
    "el los las y una por con para su del se no lo es al"
).split()


class Rule(NamedTuple):
    """Keeps a document if ``measure`` lies between ``least`` and ``most``, where given."""

    measure: str
    least: float | None = None
    most: float | None = None


# Ratios are per word, per character of words (shouted: capitals) or per line that holds a word.  A stutter repeats the word before it.
RULES = (
    Rule("mean_word_chars", 2, 15),
    Rule("symbol_ratio", most=0.1),
    Rule("stop_word_ratio", least=0.02),
    Rule("repeated_line_ratio", most=0.5),
    Rule("stutter_ratio", most=0.3),
    Rule("shouted_ratio", most=0.5),
)
LEAST_WORDS, MOST_REPEATED_PERCENT = 10, 20


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, wherever the optimizer moves the expression."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def count_characters(text: Column, others: str) -> Column:
    """How many characters of ``text`` don't match the class ``others``."""
    return F.length(F.regexp_replace(F.coalesce(text, F.lit("")), f"{others}+", "")).cast("long")


def repeated_words(words: Column) -> Column:
    """How many words lie in a run of five words that occurs twice or more, each word counted once."""

    def covered(windows: Column) -> Column:
        def places(ranked: Column) -> Column:
            twice = F.filter(
                ranked,
                lambda x, i: (x["hash"] == F.get(ranked, i + 1)["hash"]).eqNullSafe(F.lit(True))
                | (x["hash"] == F.get(ranked, i - 1)["hash"]).eqNullSafe(F.lit(True)),
            )
            return F.array_sort(F.transform(twice, lambda x: x["place"]))

        def total(starts: Column) -> Column:
            new = F.transform(starts, lambda x, i: F.least(F.coalesce(F.get(starts, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW)))
            return F.aggregate(new, F.lit(0).cast("long"), lambda a, b: a + b)

        ranked = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        slow = let(ranked, lambda r: let(places(r), total))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(slow)

    def windows(hashes: Column) -> Column:
        first = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0)))
        return F.transform(first, lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, WINDOW))))

    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: let(windows(hashes), covered))


def measures(text: Column) -> Column:
    """A struct of counts and ratios of ``text``; a null text has no words."""

    def per(count: Column, total: Column) -> Column:
        return F.when(total > 0, count / total).otherwise(F.lit(0.0))

    def of(words: Column, lines: Column) -> Column:
        counts = F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            count_characters(text, r"[^#*$%&|<>]").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: F.lower(F.rtrim(w, F.lit(".,;:!?"))).isin(STOP_WORDS))).alias("n_stop_words"),
            F.size(F.filter(words, lambda w, i: (i > 0) & (w == F.get(words, i - 1)))).alias("n_stutters"),
            count_characters(text, r"[^\p{Lu}]").alias("n_upper"),
            F.size(lines).alias("n_lines"),
        )
        return let(
            counts,
            lambda c: F.struct(
                *(c[name].alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
                per(c["word_chars"], c["n_words"]).alias("mean_word_chars"),
                per(c["n_symbols"], c["n_words"]).alias("symbol_ratio"),
                per(c["n_stop_words"], c["n_words"]).alias("stop_word_ratio"),
                per(c["n_stutters"], c["n_words"]).alias("stutter_ratio"),
                per(c["n_dup_lines"], c["n_lines"]).alias("repeated_line_ratio"),
                per(c["n_upper"], c["word_chars"]).alias("shouted_ratio"),
            ),
        )

    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(NOT_SPACE))
    return let(words_of(text), lambda words: let(lines, lambda found: of(words, found)))


def judged(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The measures of ``text`` with ``base_failed``, ``kept`` and ``failed_rules`` (their measures' names)."""

    def judge(m: Column) -> Column:
        base = (m["n_words"] < LEAST_WORDS) | (100 * m["n_repeat_words"] > MOST_REPEATED_PERCENT * m["n_words"])
        broken = [
            F.when((m[r.measure] < r.least if r.least is not None else F.lit(False)) | (m[r.measure] > r.most if r.most is not None else F.lit(False)), F.lit(r.measure))
            for r in rules
        ]
        failed = F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")
        return F.struct(m.alias("measures"), base.alias("base_failed"), (~base & (F.size(failed) == 0)).alias("kept"), failed.alias("failed_rules"))

    return let(measures(text), judge)


def judge_documents(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``id_col``, the measures, ``base_failed``, ``kept`` and ``failed_rules``.

    ``base_failed`` means fewer than ten words or over a fifth of the words in
    repeated runs of five; ``kept`` also needs every rule.  Null and empty texts
    have no words and fail.  Every row gives one row; other columns are left out.
    """
    rows = docs.select(docs[id_col].alias("id"), judged(docs[text_col], rules).alias("j"))
    out = rows.select("id", "j.measures.*", "j.base_failed", "j.kept", "j.failed_rules")
    return out.withColumnRenamed("id", id_col)


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text passes."""
    return docs.filter(judged(docs[text_col], rules)["kept"])
