"""SQL expressions for parsing CSV lines.

Spark's CSV reader pads short lines, trims numbers and does not report which field failed to parse.
Giving the data supplier a reason for every rejected line requires the raw field values.
"""

from pyspark.sql.types import DataType, IntegralType, StringType

from riskloom.functions import sql

# Possessive quantifiers keep the matching iterative, so a very long field cannot overflow the stack.
_QUOTED_BODY = '(?:[^"]++|"")*+'
_FIELD = sql.text(f',((?:"{_QUOTED_BODY})?+[^,]*+)')
_QUOTED_FIELD = sql.text(f'\\A"({_QUOTED_BODY})"?')
_INTEGER_PATTERN = sql.text(r"\A[+-]?[0-9]++\z")


def split_fields(line: str) -> str:
    """Split a line into fields, preserving quotes. An unclosed quote extends to the end of the line."""
    quoted_fields = f"regexp_extract_all(concat(',', {line}), {_FIELD})"
    return f"""if(contains({line}, '"'), {quoted_fields}, split({line}, ','))"""


def unquote(field: str) -> str:
    """Strip a field's enclosing quotes and unescape doubled quotes. An empty result becomes null."""
    unquoted = f"""replace(regexp_replace({field}, {_QUOTED_FIELD}, '$1'), '""', '"')"""
    return f"""nullif(if(startswith({field}, '"'), {unquoted}, {field}), '')"""


def typed(field: str, data_type: DataType) -> str:
    """Cast a field to ``data_type``, or to null if invalid. Integers allow only an optional sign and digits."""
    if isinstance(data_type, StringType):
        return field
    cast_expr = f"try_cast({field} AS {data_type.simpleString()})"
    return (
        f"if({field} RLIKE {_INTEGER_PATTERN}, {cast_expr}, NULL)"
        if isinstance(data_type, IntegralType)
        else cast_expr
    )
