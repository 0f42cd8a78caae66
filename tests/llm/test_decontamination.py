import pytest

from riskloom.llm import decontamination
from riskloom.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_documents,
    with_template,
)
from tests.helpers import assert_rows_equal, get_executed_plan, create_df
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_corpus_df,
    is_native_plan,
    make_edge_case_rows,
    generate_text,
    create_df_with_conflicts,
)

# These questions are synthetic test data.
QUESTION_TEMPLATE = (
    "{0} walks {3} {5} to school and {1} walks {4} {5}. On the way home {2} takes a detour of {4} {5}. "
    "How much further than {1} does {0} walk?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Alice", "Bob", "Alice", 12, 7, "miles")
SHORT_QUESTION = "Which gas makes up most of the atmosphere?"
SERIES_QUESTION = "Continue 1 2 3 5 8 13 21 34 55 89 144 233 377"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, SERIES_QUESTION),
    (4, "Name a prime."),
    (5, None),
    (6, ""),
    (None, generate_text("item", 40)),
    (7, QUESTION_TEMPLATE.format("Ann", "Ben", "Ann", 3, 4, "km")),
]
EXPECTED_MATCH_BY_PASSAGE = {
    ORIGINAL_QUESTION: "verbatim",
    ORIGINAL_QUESTION.upper(): "verbatim",
    ORIGINAL_QUESTION.lower().replace(" ", " \n").replace(".", " !"): "verbatim",
    " ".join(ORIGINAL_QUESTION.split()[5:20]): "verbatim",
    SHORT_QUESTION: "verbatim",
    SERIES_QUESTION: "verbatim",
    generate_text("item", 40): "verbatim",
    QUESTION_TEMPLATE.format(
        "Priya", "Omar", "Priya", "1,250.5", "nine", "metres"
    ): "reparameterised",
    "Priya walks 1 mile to school and Omar walks 2 km. On the way home Chen takes a detour of 3 hours. "
    "How much further than Zoe does Ivan walk?": None,
    " ".join(ORIGINAL_QUESTION.split()[1:12]): None,
    "Invoice 7 7 4 1 9 3 2 2 6 8 1 5 4": None,
    "Name a prime.": None,
}
ROWS = [
    (i, f"{generate_text(i)} {passage} {generate_text(-i - 1)}")
    for i, passage in enumerate(EXPECTED_MATCH_BY_PASSAGE)
]


@pytest.fixture(scope="module")
def benchmark(spark):
    return create_df_with_conflicts(spark, "item_id long, text string", BENCHMARK_ITEMS)


def test_replaces_numbers_names_and_units_with_typed_placeholders(spark):
    texts_df = create_df(
        spark,
        "text string",
        [("If Zoë pays $1,200.50 for her two kg of TEA...",), ("?",)],
    )
    expected = "if <name> pays <number> for <pronoun> <number> <unit> of tea".split()
    assert [row.template for row in with_template(texts_df).collect()] == [expected, []]


def test_flags_leaks_without_false_positives(spark, any_size, benchmark):
    edge_rows = make_edge_case_rows()
    extra_rows = [
        ROWS[0],
        (0, generate_text("same id")),
        (None, ORIGINAL_QUESTION),
        (99, generate_text("long", 60_000) + " " + ORIGINAL_QUESTION),
    ]
    flagged_df = flag_documents(
        create_corpus_df(spark, ROWS + extra_rows + edge_rows), benchmark
    )
    match_types = [
        *EXPECTED_MATCH_BY_PASSAGE.values(),
        "verbatim",
        None,
        "verbatim",
        "verbatim",
        *[None] * len(edge_rows),
    ]
    expected = [
        (row[0], match_type is not None, match_type)
        for row, match_type in zip(
            ROWS + extra_rows + edge_rows, match_types, strict=True
        )
    ]
    assert_rows_equal(flagged_df.drop("n_leaked_tokens"), expected)


def test_find_leaks_returns_span_and_benchmark_item(spark, benchmark):
    leaks_df = find_leaks(
        create_corpus_df(spark, [ROWS[0], (1, BENCHMARK_ITEMS[-1][1])]), benchmark
    )
    assert_rows_equal(leaks_df, [(0, 1, 80, 110, 18, 18), (1, 7, 0, 30, 18, 18)])
    assert is_native_plan(get_executed_plan(leaks_df))


def test_checks_every_slot_pattern_of_a_matching_template(spark):
    # These questions are synthetic test data. The two letter items differ only in names that never share a window.
    walk_template = (
        "{} walks {} miles to school and {} walks {} km. On the way home {} takes a detour of {} hours. "
        "How much further than {} does {} walk?"
    )
    letter_template = "{} wrote to {} friends and then to {} cousins and then to {} aunts before {} came home"
    items = [
        (1, ORIGINAL_QUESTION),
        (8, walk_template.format("Ann", 5, "Ben", 6, "Cal", 9, "Dee", "Eli")),
        (10, letter_template.format("Ann", 1, 2, 3, "Ann")),
        (11, letter_template.format("Ann", 1, 2, 3, "Ben")),
    ]
    texts = [
        walk_template.format("Priya", 1, "Omar", 2, "Chen", 3, "Zoe", "Ivan"),
        QUESTION_TEMPLATE.format("Priya", "Omar", "Priya", 1, 2, "metres"),
        letter_template.format("Zoe", 4, 5, 6, "Ivan"),
        letter_template.format("Zoe", 4, 5, 6, "Zoe"),
        walk_template.format("Priya", 1, "Priya", 2, "Chen", 3, "Zoe", "Ivan"),
    ]
    leaks_df = find_leaks(
        create_corpus_df(spark, list(enumerate(texts))),
        create_df(spark, "item_id long, text string", items),
    )
    assert_rows_equal(
        leaks_df,
        [
            (0, 8, 0, 30, 18, 0),
            (1, 1, 0, 30, 18, 0),
            (2, 11, 0, 19, 7, 0),
            (3, 10, 0, 19, 7, 0),
        ],
    )


def test_counts_tokens_from_overlapping_items_once(spark):
    tokens = generate_text("shared", 60).split()
    items = [
        (1, " ".join(tokens[:40])),
        (2, " ".join(tokens[20:])),
        (3, " ".join(tokens[10:19])),
    ]
    flagged_df = flag_documents(
        create_corpus_df(spark, [(0, " ".join(tokens))]),
        create_df(spark, "item_id long, text string", items),
    )
    assert_rows_equal(flagged_df, [(0, True, 60, "verbatim")])


def test_items_sharing_a_template_produce_one_match(spark):
    items = [
        (n, QUESTION_TEMPLATE.format("Ann", "Ben", "Ann", n, n + 1, "km"))
        for n in range(200)
    ]
    docs_df = create_corpus_df(spark, [(0, items[150][1])])
    items_df = create_df(spark, "item_id long, text string", items)
    assert (
        decontamination._match_windows(
            docs_df, items_df, decontamination.TemplateMatchConfig()
        ).count()
        == 18
    )
    assert_rows_equal(find_leaks(docs_df, items_df), [(0, 150, 0, 30, 18, 18)])


def test_matches_slot_heavy_items_by_total_literal_word_count(spark):
    # These questions are synthetic test data.
    weights_template = (
        "{} has {} kg, {} has {} kg and {} has {} kg. How many kg has {}?"
    )
    mean_template = "Find the mean of {} km, {} km, {} km, {} km, {} km."
    items = [
        (1, weights_template.format("Tom", 3, "Ann", 5, "Bob", 7, "Tom")),
        (2, mean_template.format(1, 2, 3, 4, 5)),
        (3, SERIES_QUESTION),
    ]
    n_leaked_by_text = {
        weights_template.format("Raj", 4, "Mia", 6, "Leo", 9, "Raj"): 18,
        weights_template.format("Raj", 4, "Mia", 6, "Leo", 9, "nobody"): 17,
        mean_template.format(9, 8, 7, 6, 50): 14,
        "Raj has 4 kg, Mia has 6 km and Leo has 9 cups. How many days has Zoe?": 0,
        "Raj has 4 kg, Mia has 6 kg and Leo has 9 kg.": 0,
        "Invoice 7 70 4 1 9 3 2 20 6 8 10 5 40": 0,
    }
    docs_df = create_corpus_df(
        spark,
        [
            (n, f"{generate_text(n)} {text} {generate_text(-n - 1)}")
            for n, text in enumerate(n_leaked_by_text)
        ],
    )
    expected = [
        (n, n_leaked > 0, n_leaked, "reparameterised" if n_leaked else None)
        for n, n_leaked in enumerate(n_leaked_by_text.values())
    ]
    assert_rows_equal(
        flag_documents(docs_df, create_df(spark, "item_id long, text string", items)),
        expected,
    )


def test_drops_only_contaminated_rows(spark, benchmark):
    clean_rows = [
        row
        for row, match_type in zip(ROWS, EXPECTED_MATCH_BY_PASSAGE.values())
        if match_type is None
    ] + [(None, None)]
    clean_df = drop_contaminated(
        create_corpus_df(spark, [*ROWS, (None, None), (None, ORIGINAL_QUESTION)]),
        benchmark,
    )
    assert_rows_equal(clean_df, [(*row, *CONFLICTING_COLUMNS) for row in clean_rows])


def test_handles_empty_corpus_or_benchmark(spark, benchmark):
    assert flag_documents(create_corpus_df(spark, []), benchmark).count() == 0
    assert drop_contaminated(
        create_corpus_df(spark, ROWS), benchmark.limit(0)
    ).count() == len(ROWS)
