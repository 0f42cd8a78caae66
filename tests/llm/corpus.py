"""Small synthetic text corpora for tests."""

import random

from tests.helpers import create_df

SYLLABLES = "ka lo mi nu re sa ti vo be du fa go".split()
FUNCTION_WORDS = "the of and to in it was".split()
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  two words\n",
    "ΟΔΟΣ İstanbul Straße é ́x y z\x85\x1c 日本語のテキスト 🙂👩‍👩‍👧",
    "it's 1,234.5% <|endoftext|> \x00 they'll\n\n\n   end  ",
    "x" * 5_000,
)
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "row",
    "words",
    "score",
    "features",
    "rank",
    "shard",
    "kept",
    "size",
    "digest",
    "_salt",
    "with.dot",
)


def words(seed, count):
    rng = random.Random(seed)
    return [
        (
            rng.choice(FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def generate_text(seed, count=80):
    """Generate ``count`` words of text, with ten words per sentence and three sentences per line."""
    tokens = words(seed, count)
    sentences = [
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, count, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def create_df_with_conflicts(spark, schema, rows):
    """Create a three-partition DataFrame with the ``CONFLICTING_COLUMNS`` added, each set to its own name."""
    extra_schema = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    return create_df(
        spark,
        f"{schema}, {extra_schema}",
        [(*row, *CONFLICTING_COLUMNS) for row in rows],
    ).repartition(3)


def create_corpus_df(spark, rows):
    return create_df_with_conflicts(spark, "doc_id long, text string", rows)


def make_edge_case_rows(first_id=1_000):
    """Return the edge-case texts plus a very long document, a duplicate row and a row with a null ID."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text("long", 60_000)], first_id))
    return [*rows, rows[3], (None, generate_text("unnamed"))]


def is_native_plan(plan):
    return not any(
        keyword in plan
        for keyword in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )
