import random
import re
from collections import Counter

from pyspark.sql.functions import col

from riskloom.llm.quality_rules import (
    clean_documents,
    evaluate_documents,
    first_failed_line_rule,
)
from tests.helpers import assert_rows_equal, get_executed_plan, create_df
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_corpus_df,
    is_native_plan,
    make_edge_case_rows,
    generate_text,
    words,
)

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
NAV_MENU_LINE = "Home | News | Sport | Weather"


def brute_force_counts(doc_id, text):
    text = text or ""
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    base_failed = len(tokens) < 50 or 100 * n_repeat_words > 50 * len(tokens)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        doc_id,
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    alphabet = ["a", "b", "é", "#", " ", " ", " ", "\n", "\r", " "]
    rows = [
        *make_edge_case_rows(),
        *((i, "".join(rng.choices(alphabet, k=i * 2))) for i in range(200)),
    ]
    assert_rows_equal(
        evaluate_documents(create_corpus_df(spark, rows)).select(*COUNT_COLUMNS),
        [brute_force_counts(*row) for row in rows],
    )


def test_reports_first_failed_rule_for_each_line(spark):
    expected_rule_by_line = {
        "The river rose overnight.": None,
        'She asked, "Is it over?"': None,
        "The river rose overnight, and the bridge was closed. Photo: archive": None,
        "川の水位が上がった。": None,
        "  ": None,
        NAV_MENU_LINE: "navigation",
        "» Read more...": "navigation",
        "This site uses cookies.": "boilerplate",
        "*** buy $$$ now ###.": "symbols",
        "THE RIVER ROSE OVERNIGHT AND NOBODY CAME!!": "shouting",
        "river bridge flood photos": "punctuation",
    }
    lines_df = create_df(
        spark, "line string", [(line,) for line in expected_rule_by_line]
    )
    assert_rows_equal(
        lines_df.select("line", first_failed_line_rule(col("line"))),
        list(expected_rule_by_line.items()),
    )


def test_removes_failing_lines_then_drops_documents_that_lose_too_much_text(spark):
    rows = [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (None, f"{NAV_MENU_LINE}\n{generate_text(2)}\n\nAll rights reserved."),
        (3, generate_text(3) + "\n" + " | ".join(words(4, 80))),
        (4, generate_text(4, 40)),
        (5, generate_text(5, 30) + "\n" + generate_text(5, 30)),
        (6, None),
        (7, generate_text(7, 90_000)),
    ]
    cleaned_df = clean_documents(create_corpus_df(spark, rows))
    assert cleaned_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert_rows_equal(
        cleaned_df,
        [
            (*row, *CONFLICTING_COLUMNS)
            for row in (rows[0], rows[1], rows[-1], (None, generate_text(2) + "\n"))
        ],
    )
    assert clean_documents(create_corpus_df(spark, [])).count() == 0


def test_plan_is_native_has_no_shuffle_and_tokenizes_once(spark, tiny_dir):
    plan = get_executed_plan(
        clean_documents(spark.read.parquet(f"{tiny_dir}/documents.parquet"))
    )
    assert is_native_plan(plan) and "Exchange" not in plan
    assert plan.count("regexp_extract_all") == 1
