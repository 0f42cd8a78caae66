"""Rule-based cleaning: remove non-prose lines, then drop documents that lose too much text as a result.

All rules are row-level SQL expressions, so there is no shuffle and no Python runs on the executors.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    ceil,
    coalesce,
    col,
    explode,
    flatten,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    substr,
    transform,
    try_divide,
    when,
    zip_with,
)

from riskloom.llm.frames import WORD_PATTERN, wrap_row_in_struct, sanitize_text

SYMBOL_PATTERN = r"[#*$%&|<>]"
SENTENCE_MARKS = ".!?…。！？؟।"
MENU_SEPARATOR_PATTERN = "[|»›·•]"
# Lines that consist of one of these phrases are treated as site navigation.
NAVIGATION_LINES = (
    "home",
    "menu",
    "search",
    "next",
    "previous",
    "back to top",
    "skip to content",
    "read more",
    "share",
    "log in",
    "sign in",
    "sign up",
    "contact us",
    "about us",
)
# Short lines that contain one of these phrases are treated as boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "licensed under",
    "released under",
    "license-identifier",
    "privacy policy",
    "terms of use",
    "terms of service",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "enable javascript",
    "subscribe to our",
    "lorem ipsum",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "derechos reservados",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for line-level rules, document-level rules and the fraction of characters that may be removed."""

    max_symbol_share: float = 0.1
    max_unfinished_share: float = 0.5
    max_menu_item_chars: int = 30
    max_notice_chars: int = 200
    min_shouted_chars: int = 30
    navigation_lines: tuple[str, ...] = NAVIGATION_LINES
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_lost_share: float = 0.4
    min_words: int = 50
    max_repeat_percent: int = 50


def _build_phrase_pattern(phrases: Iterable[str]) -> str:
    return (
        "(?:"
        + ("|".join(rf"\Q{phrase.lower()}\E" for phrase in phrases) or "(?!)")
        + ")"
    )


def _count_matching_chars(text: Column, character_class: str) -> Column:
    return F.length(text) - F.length(regexp_replace(text, character_class, ""))


def first_failed_line_rule(
    line: Column, rules: QualityRules = QualityRules()
) -> Column:
    """Return the name of the first rule that a line fails, or null if it passes. Blank lines always pass.

    ``navigation``: a menu entry, or short items between separators. ``boilerplate``: a short notice.
    ``symbols``: too much markup. ``shouting``: all uppercase. ``punctuation``: too much text follows the
    last sentence terminator; a paragraph that only ends in a caption or a link still passes.
    """
    length = F.length(line)
    is_short = length <= rules.max_notice_chars
    is_menu = _count_matching_chars(line, MENU_SEPARATOR_PATTERN) >= greatest(
        lit(2), length / rules.max_menu_item_chars
    )
    is_menu_entry = is_short & lower(line).rlike(
        rf"^\W*+{_build_phrase_pattern(rules.navigation_lines)}\W*$"
    )
    suffix = substr(
        line,
        greatest(lit(1), ceil(length * (1 - rules.max_unfinished_share)).cast("int")),
    )
    return (
        when(~line.rlike(r"\S"), None)
        .when(is_menu_entry | is_menu, "navigation")
        .when(
            is_short
            & lower(line).rlike(_build_phrase_pattern(rules.boilerplate_phrases)),
            "boilerplate",
        )
        .when(
            _count_matching_chars(line, SYMBOL_PATTERN)
            > length * rules.max_symbol_share,
            "symbols",
        )
        .when(
            (length >= rules.min_shouted_chars)
            & ~line.rlike(r"[\p{Ll}\p{Lo}]")
            & line.rlike(r"\p{Lu}"),
            "shouting",
        )
        .when(~suffix.rlike(f"[{SENTENCE_MARKS}]"), "punctuation")
    )


def _with_repeated_word_count(df: DataFrame) -> DataFrame:
    """Add the number of words covered by repeated trigrams. Sorting the trigrams makes duplicates adjacent."""
    n_trigrams = greatest(size("words") - 2, lit(0))
    shifted_words = [
        F.slice("words", start, n_trigrams).alias(name)
        for start, name in enumerate("abc", 1)
    ]
    positions = F.slice(sequence(lit(0), n_trigrams), 1, n_trigrams).alias("at")
    trigrams = col("windows")

    def equals_previous(index: Column) -> Column:
        current = trigrams[index]
        previous = trigrams[index - 1]
        return (
            (current.c == previous.c)
            & (current.b == previous.b)
            & (current.a == previous.a)
        )

    def get_word_positions(index: Column) -> Column:
        return array(
            *(
                trigrams[index - lag].at + offset
                for lag in (0, 1)
                for offset in range(3)
            )
        )

    repeat_indices = F.filter(sequence(lit(1), size(trigrams) - 1), equals_previous)
    count = when(
        size(trigrams) > 1,
        size(array_distinct(flatten(transform(repeat_indices, get_word_positions)))),
    ).otherwise(0)
    with_trigrams = df.withColumn(
        "windows", sort_array(arrays_zip(*shifted_words, positions))
    )
    return with_trigrams.withColumn("n_repeat_words", count.cast("long")).drop(
        "windows"
    )


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    text = col("text")
    lines = col("lines")
    violations = col("faults")
    tokenized = wrap_row_in_struct(docs, text=sanitize_text()).withColumns(
        {
            "words": regexp_extract_all(text, lit(WORD_PATTERN), 0),
            "lines": split(text, "\n"),
        }
    )
    annotated = _with_repeated_word_count(tokenized).withColumns(
        {
            "faults": transform(
                lines, lambda line: first_failed_line_rule(line, rules)
            ),
            "worded": F.filter(lines, lambda line: line.rlike(WORD_PATTERN)),
        }
    )
    valid_lines = zip_with(
        lines, violations, lambda line, violation: when(violation.isNull(), line)
    )
    metrics = annotated.select(
        "row",
        size("words").cast("long").alias("n_words"),
        F.length(array_join("words", "")).cast("long").alias("word_chars"),
        _count_matching_chars(text, SYMBOL_PATTERN).cast("long").alias("n_symbols"),
        (size("worded") - size(array_distinct("worded")))
        .cast("long")
        .alias("n_dup_lines"),
        "n_repeat_words",
        size(array_compact(violations)).cast("long").alias("n_removed_lines"),
        array_join(sort_array(array_distinct(violations)), ",").alias("line_faults"),
        array_join(valid_lines, "\n").alias("clean_text"),
        F.length(text).alias("length"),
    )
    too_short = col("n_words") < rules.min_words
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    removed_fraction = coalesce(
        1 - try_divide(F.length("clean_text"), "length"), lit(0.0)
    )
    evaluated = metrics.withColumns(
        {"lost_share": removed_fraction, "base_failed": too_short | too_repetitive}
    ).drop("length")
    return evaluated.withColumn(
        "kept", ~col("base_failed") & (col("lost_share") <= rules.max_lost_share)
    )


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's full-text metrics, its ``clean_text`` with failing lines removed, and the filter result.

    ``base_failed`` flags texts that are too short or too repetitive before cleaning. ``kept`` also requires that
    the ``lost_share`` of characters is within its limit. An empty text has zero counts and is not kept. Rows are
    evaluated independently, so duplicate rows and null ids pass through, and empty input yields no rows.
    """
    return _apply_quality_rules(docs, rules).select("row.doc_id", "*").drop("row")


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that ``evaluate_documents`` keeps, with all their columns and the cleaned ``text``."""
    # Filter with explode: predicate pushdown would inline a plain filter's inputs and recompute them at every use.
    cleaned_row = explode(
        when(col("kept"), array(col("row").withField("text", col("clean_text"))))
    )
    return (
        _apply_quality_rules(docs, rules)
        .select(cleaned_row.alias("row"))
        .select("row.*")
    )
