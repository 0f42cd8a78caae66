import random
import re

import pytest

from riskloom.llm import url_filter
from riskloom.llm.url_filter import evaluate_urls, keep_allowed
from tests.helpers import assert_rows_equal, get_executed_plan, create_df
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    is_native_plan,
    create_df_with_conflicts,
)

RULE_SCHEMA = "action string, host string, path string"
PAGE_SCHEMA = "page_id long, url string"
EDGE_CASE_URLS = (
    None,
    "",
    "a.b/x",
    "://",
    "http://b",
    "http://b?q=/x",
    "http://A.B/X#/x",
    "http://É.b/",
    "http://b:80/x",
    "http://.b//x",
    "http://b./x",
    "x?next=http://a.b/x\n/y",
    "http://" + "a." * 500 + "b" + "/x" * 5_000,
)


def brute_force_match(page_id, url, rules, default_action):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (len(suffix + prefix), len(suffix), suffix + prefix, action)
        for action, suffix, prefix in rules
        if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
    ]
    return (
        page_id,
        host,
        path,
        *max(matching_rules, default=(0, 0, None, default_action))[2:],
    )


@pytest.mark.parametrize(
    "prefix_digits",
    [1, url_filter.PREFIX_DIGITS],
    ids=["colliding prefixes", "usual prefixes"],
)
def test_rule_evaluation_matches_brute_force(
    spark, any_size, monkeypatch, prefix_digits
):
    monkeypatch.setattr(url_filter, "PREFIX_DIGITS", prefix_digits)
    rng = random.Random(1)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (rng.choice(url_filter.ACTIONS), *generate_host_and_path()) for _ in range(60)
    ]
    pages = list(
        enumerate(
            [
                *EDGE_CASE_URLS,
                *("https://" + "".join(generate_host_and_path()) for _ in range(300)),
            ]
        )
    )
    pages += [pages[-1], (None, pages[-2][1])]
    result_df = evaluate_urls(
        create_df_with_conflicts(spark, PAGE_SCHEMA, pages),
        create_df(spark, RULE_SCHEMA, rules),
        "block",
    )
    assert_rows_equal(
        result_df, [brute_force_match(*page, rules, "block") for page in pages]
    )
    assert is_native_plan(get_executed_plan(result_df))


def test_handles_edge_case_rules_and_rejects_invalid_actions(spark):
    rules = [
        ("block", "A.org", None),
        ("allow", "b.org", "/"),
        ("block", "b.org", "/"),
        ("block", None, "/"),
    ]
    pages = [(1, "http://a.org"), (2, "http://b.org/"), (3, "http://c.org/"), (4, None)]
    allowed_df = keep_allowed(
        create_df_with_conflicts(spark, PAGE_SCHEMA, pages),
        create_df(spark, RULE_SCHEMA, rules),
    )
    assert_rows_equal(allowed_df, [(*page, *CONFLICTING_COLUMNS) for page in pages[2:]])
    with pytest.raises(Exception, match="An action must be"):
        evaluate_urls(
            create_df(spark, PAGE_SCHEMA, pages),
            create_df(spark, RULE_SCHEMA, [("deny", "a.org", "/")]),
        )


def test_handles_empty_pages_or_rules(spark):
    assert (
        evaluate_urls(
            create_df(spark, PAGE_SCHEMA, []),
            create_df(spark, RULE_SCHEMA, [("block", "org", "/")]),
        ).count()
        == 0
    )
    result_df = evaluate_urls(
        create_df(spark, PAGE_SCHEMA, [(1, "http://a.org/")]),
        create_df(spark, RULE_SCHEMA, []),
    )
    assert_rows_equal(result_df, [(1, "a.org", "/", None, "allow")])
