"""Detect benchmark contamination in a corpus, including items with substituted numbers, names and units.

Documents and benchmark items are normalized to templates in which those words become typed placeholders (slots),
then joined on the hashes of sliding windows. A match counts if the document fills the slots consistently: a name
or number in the item must map to a single value in the document. Everything runs in the JVM.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from riskloom.llm.frames import wrap_row_in_struct, sanitize_text
from riskloom.operators.records import bloom_filter_by_keys
from riskloom.session import materialize

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
PRONOUN = "<pronoun>"
# A token is a number, one character of a script without spaces, or a run of letters. Punctuation is ignored.
TOKEN_PATTERN = r"[0-9]++(?:[.,][0-9]++){0,8}+|[\x{3040}-\x{9FFF}]|[\p{L}\p{M}&&[^\x{3040}-\x{9FFF}]]++"
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
UNIT_WORDS = """
    mm cm km meter meters metre metres kilometer kilometers kilometre kilometres centimeter centimeters inch inches
    foot feet yard yards mile miles mph mg kg gram grams kilogram kilograms ounce ounces pound pounds ton tons
    ml liter liters litre litres cup cups gallon gallons second seconds minute minutes hour hours day days week weeks
    month months year years cent cents dollar dollars euro euros yen percent degree degrees
""".split()
# Pronouns change when names are substituted, so they are placeholders whose values are not compared.
PRONOUNS = "he she him her his hers himself herself".split()
# Words that are capitalised because they open a sentence, not because they are names.
SENTENCE_OPENERS = """
    a an the this that these those it its they their we you there each every all some no if when while after before
    then so but and or in on at for from to of with by as is are was were do does did can will how what which who
    why where find calculate compute determine given let suppose
""".split()


@dataclass(frozen=True)
class TemplateMatchConfig:
    """Thresholds for matching a passage to a benchmark item.

    An item shorter than ``window`` tokens is matched in full, or skipped if it has fewer than ``min_item_tokens``.
    A window whose share of literal (non-placeholder) tokens is below ``min_literal_share`` is too generic on its
    own. It counts only if it is verbatim, or if its passage has in total as many literals as one window requires.
    A passage that covers an entire item requires only as many as an item of ``min_item_tokens`` tokens.
    """

    window: int = 13
    min_item_tokens: int = 8
    min_literal_share: float = 0.5


def _to_template_token(written: Column, word: Column) -> Column:
    return (
        when((word < ":") | word.isin(NUMBER_WORDS), NUMBER)
        .when(word.isin(UNIT_WORDS), UNIT)
        .when(word.isin(PRONOUNS), PRONOUN)
        .when(
            (written == word)
            | word.isin(SENTENCE_OPENERS)
            | (written == upper(written)),
            word,
        )
        .otherwise(NAME)
    )


def with_template(df: DataFrame) -> DataFrame:
    """Replace ``text`` with two arrays of equal length: its lowercase ``words`` and its ``template`` tokens."""
    tokenized = df.withColumn(
        "written", regexp_extract_all("text", lit(TOKEN_PATTERN), 0)
    ).drop("text")
    lowercased = F.slice(
        split(lower(array_join("written", " ")), " "), 1, size("written")
    )
    template = zip_with("written", "words", _to_template_token)
    return (
        tokenized.withColumn("words", lowercased)
        .withColumn("template", template)
        .drop("written")
    )


def _explode_windows(df: DataFrame) -> DataFrame:
    """Explode templates into sliding windows of ``width`` tokens, with start position ``at`` and hash ``window``."""
    last_start = size("template") - col("width") + 1
    windows = df.withColumn(
        "at", explode(when(last_start >= 1, sequence(lit(1), last_start)))
    )
    return windows.withColumn("window", xxhash64(F.slice("template", "at", "width")))


def _slot_pattern() -> Column:
    """Map each slot to the position where its value first occurs in the text, and every other token to 0."""

    def first_position(kind: Column, word: Column) -> Column:
        return when(
            kind.isin(NUMBER, NAME, UNIT), array_position("words", word)
        ).otherwise(0)

    return zip_with("template", "words", first_position)


def _build_benchmark_windows(
    benchmark: DataFrame, config: TemplateMatchConfig
) -> DataFrame:
    """Build all windows of each benchmark item in its original, lowercase and uppercase variants.

    The variants are needed because names cannot be detected in a copy that is all in one case.
    Items have the same ``form`` if their full templates and slot patterns are equal.
    """
    text = sanitize_text()
    cases = array(text, lower(text), upper(text)).alias("cases")
    templates = with_template(benchmark.select("item_id", text.alias("text"), cases))
    forms = templates.withColumn("form", xxhash64("template", _slot_pattern()))
    case_variants = with_template(
        forms.select("item_id", "form", explode("cases").alias("text"))
    )
    width = greatest(
        least(size("template"), lit(config.window)), lit(config.min_item_tokens)
    )
    windows = _explode_windows(
        case_variants.withColumns({"width": width, "pattern": _slot_pattern()})
    ).select(
        "window",
        "item_id",
        "form",
        "width",
        (size("template") - col("width") + 1).alias("n_item_windows"),
        col("at").alias("item_at"),
        F.slice("words", "at", "width").alias("words"),
        F.slice("template", "at", "width").alias("kinds"),
        F.slice("pattern", "at", "width").alias("pattern"),
    )
    return materialize(windows.distinct())


def _filter_candidate_windows(
    docs: DataFrame, benchmark_windows: DataFrame
) -> DataFrame:
    """Prefilter corpus windows with a Bloom filter of benchmark windows, so few non-matches are shuffled."""
    widths = lit(sorted(benchmark_windows.agg(collect_set("width")).first()[0])).cast(
        "array<int>"
    )
    windows = _explode_windows(with_template(docs).withColumn("width", explode(widths)))
    candidates = bloom_filter_by_keys(windows, benchmark_windows, "window")
    return candidates.select(
        "document", "at", "window", F.slice("words", "at", "width").alias("words")
    )


def _count_distinct_slots(slots: Column, *fields: str) -> Column:
    return size(
        array_distinct(
            transform(slots, lambda slot: concat_ws(" ", *(slot[f] for f in fields)))
        )
    )


def _has_consistent_slots(slots: Column) -> Column:
    """Check that the slots conflicting with the item's pattern do not outnumber those confirming it.

    A slot confirms the pattern if it repeats an earlier substitution. It conflicts if it maps one item value
    to a second replacement, or maps two of the item's names to the same replacement.
    """
    name_slots = F.filter(slots, lambda slot: slot.kinds == NAME)
    n_substitutions = _count_distinct_slots(slots, "pattern", "words")
    n_value_conflicts = n_substitutions - _count_distinct_slots(slots, "pattern")
    n_name_collisions = _count_distinct_slots(
        name_slots, "pattern", "words"
    ) - _count_distinct_slots(name_slots, "words")
    return n_value_conflicts + n_name_collisions <= size(slots) - n_substitutions


def _with_document_key(docs: DataFrame) -> DataFrame:
    """Add the ``document`` join key. The struct makes it null-safe, and the text hash separates duplicate ids."""
    return wrap_row_in_struct(
        docs,
        document=struct("doc_id", xxhash64("text").alias("text_hash")),
        text=sanitize_text(),
    )


def _match_windows(
    docs: DataFrame, benchmark: DataFrame, config: TemplateMatchConfig
) -> DataFrame:
    """Join each corpus window to every matching form and position. ``same`` is non-null for verbatim matches."""
    benchmark_windows = _build_benchmark_windows(benchmark, config)
    # Items with the same form are indistinguishable to the slot check, so collapse them into one match.
    key_cols = ["window", "form", "item_at"]
    first_item = F.min(struct("item_id", "kinds", "pattern", "n_item_windows"))
    template_index = materialize(
        benchmark_windows.groupBy(*key_cols).agg(first_item.alias("item"))
    )
    verbatim_stats = struct(
        count("*").alias("n_items"), F.min("item_id").alias("item_id")
    )
    verbatim_index = materialize(
        benchmark_windows.groupBy(*key_cols, "words").agg(verbatim_stats.alias("same"))
    )
    candidates = _filter_candidate_windows(
        _with_document_key(docs).drop("row"), benchmark_windows
    )
    matches = materialize(candidates.join(template_index, "window")).join(
        verbatim_index, [*key_cols, "words"], "left"
    )
    return matches.select("document", "at", "words", *key_cols, "same", "item.*")


def _select_best_passages(leaks: DataFrame) -> DataFrame:
    """Keep the passages that are the best match for at least one of their ``windows``. These cover all the others."""
    passage = struct(
        "item_id", "token_start", "token_end", "n_windows", "n_verbatim_windows"
    ).alias("passage")
    sort_key = struct(-col("n_verbatim_windows"), -col("n_windows"), passage).alias(
        "ranked"
    )
    candidates = leaks.select("document", sort_key, explode("windows").alias("window"))
    # Prefer a fully verbatim passage over a longer one that is not fully verbatim.
    is_fully_verbatim = col("ranked.passage.n_verbatim_windows") == col(
        "ranked.passage.n_windows"
    )
    best = coalesce(
        F.min(when(is_fully_verbatim, col("ranked"))), F.min("ranked")
    ).alias("best")
    return (
        candidates.groupBy("document", "window")
        .agg(best)
        .select("document", "best.passage.*")
        .distinct()
    )


def _tokens() -> Column:
    positions = sequence("at", col("at") + size("words") - 1).alias("place")
    return arrays_zip(positions, "kinds", "pattern", "words")


def _collect_array_union(arrays: Column) -> Column:
    return array_distinct(flatten(collect_list(arrays)))


def _aggregate_leak(condition: Column) -> Column:
    """Aggregate the matches that satisfy ``condition`` into a passage struct, or null if they are not a leak."""
    n_windows = count_if(condition)
    n_verbatim = count(when(condition, col("same")))
    slots = _collect_array_union(
        when(
            condition,
            F.filter(_tokens(), lambda token: token.kinds.isin(NUMBER, NAME, UNIT)),
        )
    )
    passage = struct(
        when(n_verbatim > 0, F.min("same").item_id)
        .otherwise(F.min("item_id"))
        .alias("item_id"),
        (F.min(when(condition, col("at"))) - 1).alias("token_start"),
        (F.max(when(condition, col("at") + size("words"))) - 1).alias("token_end"),
        n_windows.alias("n_windows"),
        n_verbatim.alias("n_verbatim_windows"),
        collect_list(when(condition, struct("at", size("words").alias("width")))).alias(
            "windows"
        ),
    )
    return when(
        (n_verbatim > 0) | ((n_windows > 0) & _has_consistent_slots(slots)), passage
    )


def _find_leaked_passages(
    docs: DataFrame, benchmark: DataFrame, config: TemplateMatchConfig
) -> DataFrame:
    literal_positions = F.filter(
        _tokens(), lambda token: ~token.kinds.startswith("<")
    ).place
    is_informative = col("same").isNotNull() | (
        size("literals") >= size("kinds") * config.min_literal_share
    )
    matches = (
        _match_windows(docs, benchmark, config)
        .withColumn("literals", literal_positions)
        .withColumn("telling", is_informative)
    )
    covers_item = count("*") >= F.min("n_item_windows")
    min_literals = (
        when(covers_item, config.min_item_tokens).otherwise(config.window)
        * config.min_literal_share
    )
    leak = coalesce(
        when(
            size(_collect_array_union(col("literals"))) >= min_literals,
            _aggregate_leak(lit(True)),
        ),
        _aggregate_leak(col("telling")),
    )
    # Windows with the same form and alignment offset make up one passage, so it is never longer than the item.
    passages = matches.groupBy("document", "form", col("at") - col("item_at")).agg(
        leak.alias("leak")
    )
    return _select_best_passages(
        passages.filter("leak IS NOT NULL").select("document", "leak.*")
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: TemplateMatchConfig = TemplateMatchConfig(),
) -> DataFrame:
    """Return one row per document passage that matches an item of ``benchmark`` (``item_id``, ``text``).

    A passage spans the tokens in [``token_start``, ``token_end``). It counts as a leak if one of its windows is
    verbatim, ignoring case and punctuation, or if its slots are consistent with any item of that template. If
    several items match, the closest wording is reported, with ties broken by longest match, then smallest id.
    Passages may overlap. Empty texts on either side never match.
    """
    return (
        _find_leaked_passages(docs, benchmark, config)
        .select("document.doc_id", "*")
        .drop("document")
    )


def flag_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    config: TemplateMatchConfig = TemplateMatchConfig(),
) -> DataFrame:
    """Return a ``contaminated`` flag for each row and the number of its tokens inside leaked passages.

    ``leak_kind`` is "verbatim" if any passage is fully verbatim, otherwise "reparameterised", and null for clean rows.
    Duplicate rows and null ids are checked like any other row. An empty benchmark leaves all rows clean.
    """
    has_verbatim_passage = bool_or(col("n_verbatim_windows") == col("n_windows"))
    preceding_window = (
        Window.partitionBy("document")
        .orderBy("token_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_new_tokens = col("token_end") - greatest(
        "token_start", F.max("token_end").over(preceding_window)
    )
    leak_stats = (
        _find_leaked_passages(docs, benchmark, config)
        .withColumn("n_new", n_new_tokens)
        .groupBy("document")
        .agg(
            F.sum(greatest("n_new", lit(0))).alias("n_leaked_tokens"),
            when(has_verbatim_passage, "verbatim")
            .otherwise("reparameterised")
            .alias("leak_kind"),
        )
    )
    flagged = (
        _with_document_key(docs)
        .join(leak_stats, "document", "left")
        .fillna({"n_leaked_tokens": 0})
    )
    contaminated = col("leak_kind").isNotNull().alias("contaminated")
    return flagged.select(
        "document.doc_id", contaminated, "n_leaked_tokens", "leak_kind"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: TemplateMatchConfig = TemplateMatchConfig(),
) -> DataFrame:
    """Drop rows that contain a leaked passage, preserving all input columns."""
    contaminated_keys = materialize(
        _find_leaked_passages(docs, benchmark, config).select("document").distinct()
    )
    return (
        _with_document_key(docs)
        .join(contaminated_keys, "document", "left_anti")
        .select("row.*")
    )
