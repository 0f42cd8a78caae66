"""Filter URLs against allowlists and blocklists of any size, using hashed host-suffix and path-prefix expressions.

Each URL is expanded into the ``host/path`` expressions that could match a rule. An equi-join on short hash
prefixes filters out most of them; the rest are verified by full SHA-256 digest. Everything runs in the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    left,
    length,
    lit,
    raise_error,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from riskloom.llm.frames import wrap_row_in_struct
from riskloom.session import materialize

ACTIONS = ("allow", "block")
# Six hex digits cap the broadcast at 2^24 values, regardless of the number of rules.
PREFIX_DIGITS = 6
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PARTS = "://([^/?#]*)([^?#]*)"


def _ascii_lower(host: Column) -> Column:
    return translate(host, _UPPER, _UPPER.lower())


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return _ascii_lower(regexp_extract(coalesce(url, lit("")), _PARTS, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if absent."""
    return regexp_extract(coalesce(url, lit("")), _PARTS, 2)


def _host_suffix(host: Column, n_labels: Column) -> Column:
    return call_function("substring_index", host, lit("."), -n_labels)


def _url_digest(host: Column, path: Column) -> Column:
    return unhex(sha2(concat(host, path), 256))


def _digest_prefix(digest: Column) -> Column:
    return conv(substring(F.hex(digest), 1, PREFIX_DIGITS), 16, 10).cast("long")


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Materialize one row per rule expression, with its digest and a struct that sorts by precedence."""
    host = col("host")
    path = col("path")
    action = col("action")
    validated_action = when(action.isin(*ACTIONS), action).otherwise(
        raise_error(f"An action must be one of {ACTIONS}")
    )
    normalized_df = rules.filter(host != "").select(
        _ascii_lower(host).alias("host"), coalesce(path, lit("")).alias("path"), action
    )
    expression = concat(host, path)
    precedence = struct(
        length(expression), length(host), expression.alias("rule"), action
    )
    deduplicated_df = normalized_df.groupBy("host", "path").agg(
        F.max(validated_action).alias("action")
    )
    return materialize(
        deduplicated_df.select(
            _url_digest(host, path).alias("digest"),
            size(split(host, r"\.")).alias("labels"),
            length(path).alias("path_length"),
            precedence.alias("match"),
        )
    )


def _apply_url_rules(pages: DataFrame, rules: DataFrame, default: str) -> DataFrame:
    if default not in ACTIONS:
        raise ValueError(f"The default must be one of {ACTIONS}")
    compiled_rules_df = _compile_rules(rules)
    # Expand only the label counts and path lengths used by some rule. The longest rule's length bounds both sets.
    rule_lengths = compiled_rules_df.agg(
        collect_set("labels"), collect_set("path_length")
    ).first()
    label_counts, path_lengths = (
        lit(sorted(values)).cast("array<int>") for values in rule_lengths
    )
    host, path = col("host"), col("path")
    suffixes = array_distinct(transform(label_counts, lambda n: _host_suffix(host, n)))
    prefixes = array_distinct(transform(path_lengths, lambda n: left(path, n)))

    # The page id is only a salt that spreads a very common URL across tasks to avoid skew.
    urls_df = wrap_row_in_struct(
        pages,
        host=url_host(col("url")),
        path=url_path(col("url")),
        spread=xxhash64("page_id"),
    )
    join_keys = ["host", "path", "spread"]
    expressions_df = (
        urls_df.select(*join_keys, explode(suffixes).alias("suffix"))
        .withColumn("prefix", explode(prefixes))
        .select(*join_keys, _url_digest(col("suffix"), col("prefix")).alias("digest"))
    )
    digest_prefixes_df = compiled_rules_df.select(
        _digest_prefix(col("digest")).alias("listed")
    ).distinct()
    candidates_df = expressions_df.join(
        broadcast(digest_prefixes_df),
        _digest_prefix(col("digest")) == col("listed"),
        "left_semi",
    )
    best_matches_df = (
        candidates_df.join(compiled_rules_df, "digest")
        .groupBy(*join_keys)
        .agg(F.max("match").alias("match"))
    )
    verdict = coalesce("match.action", lit(default))
    return urls_df.join(best_matches_df, join_keys, "left").select(
        "row", "host", "path", "match.rule", verdict.alias("verdict")
    )


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return the ``host``, ``path``, matched ``rule`` and ``verdict`` for each (``page_id``, ``url``) row.

    ``rules`` has the columns ``host``, ``path`` and ``action`` (allow or block). A rule matches its host and all
    subdomains if the URL's path starts with the rule's path. The longest rule takes precedence, then the one with
    the longer host, and block overrides allow for the same rule. If no rule matches, the verdict is ``default``.

    A null or schemeless URL has an empty host and matches no rule. Rules without a host are ignored, and a null
    path matches every path. Duplicate rows and null ids are preserved. The full-digest join reads materialized
    rules, so adaptive query execution broadcasts them if they are small and otherwise splits skewed partitions.
    """
    return (
        _apply_url_rules(pages, rules, default).select("row.page_id", "*").drop("row")
    )


def keep_allowed(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return the rows whose URL ``evaluate_urls`` allows, with all their columns."""
    return (
        _apply_url_rules(pages, rules, default)
        .filter("verdict = 'allow'")
        .select("row.*")
    )
