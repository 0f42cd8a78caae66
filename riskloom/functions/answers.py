"""Parsing of JSON prediction responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.functions import sql

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def parse_prediction_response(
    df: DataFrame, column: str, key: str = "output_feature_1"
) -> DataFrame:
    """Parse a JSON string column and add ``status`` and ``prob_default``.

    ``OK`` means an object with a numeric value for ``key``; for duplicate keys, the last value is used.
    ``NO_KEY`` means an object without the key, which the intake form displays as probability 0.
    Anything else is ``UNREADABLE`` and has a null probability.
    """
    response = sql.quote_identifier(column)
    # Spark stops parsing after the first JSON value. To detect trailing content, wrap the text in an
    # array and append a sentinel element that the text cannot contain.
    wrapped_json = f"concat('[', {response}, ',{{\"end\":\"', md5({response}), '\"}}]')"
    parsed_df = df.withColumns(
        {
            "_objects": expr(
                f"from_json({wrapped_json}, 'array<map<string,string>>', {_STRICT_JSON_OPTIONS})"
            ),
            "_typed": expr(
                f"from_json({response}, {sql.text(f'{sql.quote_identifier(key)} variant')}, {_STRICT_JSON_OPTIONS})"
            ),
        }
    )
    entries = f"filter(map_entries(_objects[0]), entry -> entry.key = {sql.text(key)})"
    value = (
        f"""try_cast(trim(BOTH '"' FROM element_at({entries}, -1).value) AS double)"""
    )
    status = f"""CASE
        WHEN NOT (size(_objects) = 2 AND get(_objects, 1)['end'] = md5({response})) <=> true THEN 'UNREADABLE'
        WHEN size({entries}) = 0 THEN 'NO_KEY'
        WHEN {value} IS NOT NULL AND schema_of_variant(_typed.{sql.quote_identifier(key)}) != 'STRING' THEN 'OK'
        ELSE 'UNREADABLE' END"""
    return (
        parsed_df.withColumn("status", expr(status))
        .withColumn(
            "prob_default",
            expr(f"CASE status WHEN 'OK' THEN {value} WHEN 'NO_KEY' THEN 0D END"),
        )
        .drop("_objects", "_typed")
    )
