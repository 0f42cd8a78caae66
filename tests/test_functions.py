import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.functions import sql
from riskloom.functions.answers import parse_prediction_response
from riskloom.functions.policy import (
    APPLICANT_TIERS,
    RISK_TIERS,
    Bands,
    decision,
    predicted_class,
)
from tests.helpers import INF, NAN, assert_rows_equal, create_df


def test_policy_handles_boundary_and_missing_values(spark):
    scores_df = create_df(
        spark,
        "p double",
        [(0.15,), (0.35,), (0.3504,), (0.5,), (0.7,), (None,), (NAN,)],
    )
    assert_rows_equal(
        scores_df.select(
            "p",
            RISK_TIERS.of("p"),
            APPLICANT_TIERS.of("p"),
            decision("p"),
            predicted_class("p"),
        ),
        [
            (0.15, "2: Low Risk", "Very Low", "APPROVE", 0),
            (0.35, "3: Medium Risk", "Low", "APPROVE", 0),
            (0.3504, "3: Medium Risk", "Medium", "DECLINE", 1),
            (0.5, "4: High Risk", "Medium", "DECLINE", 1),
            (0.7, "5: Very High Risk", "High", "DECLINE", 1),
            (None, None, None, None, None),
            (NAN, None, None, None, None),
        ],
    )


@pytest.mark.parametrize(
    "cuts, labels", [((2, 1), ("a", "b", "c")), ((1,), ("a",)), ((), ("a",))]
)
def test_rejects_malformed_bands(cuts, labels):
    with pytest.raises(ValueError):
        Bands(cuts, labels)


def test_literals_and_identifiers_round_trip_through_sql(spark):
    numbers = (0.1 + 0.2, -1e-300, 1e300, INF, None)
    text = "it's a \\ `test`"
    row = (
        spark.range(1)
        .selectExpr(
            *map(sql.number, numbers),
            f"{sql.text(text)} AS {sql.quote_identifier(text)}",
        )
        .first()
    )
    assert tuple(row) == (*numbers, text) and row[text] == text


def parse_with_python(text):
    try:
        response = json.loads(text, parse_constant=int)
    except ValueError:
        return "UNREADABLE", None
    if isinstance(response, dict) and "output_feature_1" not in response:
        return "NO_KEY", 0.0
    if isinstance(response, dict) and type(response["output_feature_1"]) in (
        int,
        float,
    ):
        return "OK", float(response["output_feature_1"])
    return "UNREADABLE", None


def assert_matches_python_parser(spark, responses):
    parsed_df = parse_prediction_response(
        create_df(spark, "answer string", [(text,) for text in responses]), "answer"
    )
    assert_rows_equal(
        parsed_df, [(text, *parse_with_python(text)) for text in responses]
    )


# Synthetic responses that are deliberately malformed or unusual. K is a placeholder for the probability key.
EDGE_CASE_RESPONSES = r"""
    {K:0.5}  {K:1}  {K:-0}  {K:123456789012345678901234567890}  {K:1e999}  {"output\u005ffeature_1":1}
    {K:"0.5"}  {K:"NaN"}  {K:NaN}  {K:null}  {K:true}  {K:[0.5]}  {K:01}  {K:.5}  {K:+1}
    {K:0.2,K:0.9}  {K:0.2,K:null}  {K:"x",K:0.9}  {K:0.2,K:"x"}  {K:0.2,K:"0.2"}  {K:{"a":1},K:0.3}
    {}  {"OUTPUT_FEATURE_1":0.5}  {"inner":{K:0.5}}  {"a":{"b":1,"b":2},K:0.1}
    null  0.5  "text"  [{K:0.5}]  []  timeout  {'output_feature_1':0.5}
    {K:0.5  {K:0.5,}  {K:0.5}x  {K:0.5}]  {K:0.5},{}  {K:0.5}{}  {K:0.5,"a":"\q"}
""".split() + ["", " ", "{\n K : 4.2e-01\n}"]


def test_edge_case_responses_match_python_parser(spark):
    assert_matches_python_parser(
        spark, [text.replace("K", '"output_feature_1"') for text in EDGE_CASE_RESPONSES]
    )


JSON_VALUES = st.sampled_from(
    [
        "0.25",
        "1",
        "3e-1",
        '"0.25"',
        "null",
        "false",
        "[1]",
        '{"output_feature_1":0.7}',
        '"}"',
    ]
)
JSON_MEMBERS = st.lists(
    st.tuples(st.sampled_from(['"output_feature_1"', '"other"']), JSON_VALUES).map(
        ":".join
    ),
    max_size=4,
)
JSON_OBJECTS = JSON_MEMBERS.map(lambda members: "{" + ", ".join(members) + "}")


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(JSON_OBJECTS, st.integers(0, 200)).map(
            lambda pair: pair[0][: pair[1]]
        ),
        min_size=40,
        max_size=60,
    )
)
def test_random_and_truncated_responses_match_python_parser(spark, responses):
    assert_matches_python_parser(spark, responses)
