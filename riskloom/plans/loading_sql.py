"""DuckDB reference SQL for the ``loading`` queries. Parses the stored lines directly, without staging files."""

from riskloom.schema import BUREAU_SCORES

_COLUMNS = ("applicant_id", *BUREAU_SCORES, "remark")
_UNQUOTED_FIELD = """if(field ^@ '"', replace(regexp_replace(field, '^"((?:[^"]|"")*)"?', '\\1'), '""', '"'), field)"""
_SPLIT_LINES = f"""(
    SELECT *, [nullif({_UNQUOTED_FIELD}, '')
               FOR field IN regexp_extract_all(',' || raw_line, ',((?:"(?:[^"]|"")*)?[^,]*)', 1)] AS fields
    FROM bureau_extract_lines)"""


def _parse_lines(by_name: bool) -> str:
    field_names = (
        "[lower(trim(name, ' ')) FOR name IN header.fields]"
        if by_name
        else str(list(_COLUMNS))
    )
    header_join = (
        f"JOIN (FROM {_SPLIT_LINES} WHERE line_no = 1) header USING (file_name)"
        if by_name
        else ""
    )
    field_exprs = ", ".join(
        f"line.fields[list_position({field_names}, '{name}')] AS {name}"
        for name in _COLUMNS
    )
    invalid_number_cases = " ".join(
        f"WHEN {name} IS NOT NULL AND (NOT regexp_full_match({name}, '[+-]?[0-9]+') "
        f"OR try_cast({name} AS BIGINT) IS NULL) THEN '{name}'"
        for name in BUREAU_SCORES
    )
    return f"""(
        SELECT file_name, line.raw_line, {field_exprs}, len(line.fields) = len({field_names}) AS fits,
               CASE WHEN NOT fits THEN NULL {invalid_number_cases} END AS column_name,
               CASE WHEN NOT fits THEN 'FIELD_COUNT' WHEN column_name IS NOT NULL THEN 'BAD_NUMBER' END AS reason
        FROM {_SPLIT_LINES} line {header_join} WHERE line.line_no != 1 AND trim(line.raw_line, ' ') != '')"""


_TYPED_COLUMNS = f"file_name, applicant_id, {', '.join(f'{name}::BIGINT AS {name}' for name in BUREAU_SCORES)}, remark"

CSV_LOAD = (
    f"SELECT {_TYPED_COLUMNS} FROM {_parse_lines(by_name=False)} WHERE reason IS NULL"
)

CSV_REJECTED_ROWS = f"""
    SELECT file_name, raw_line, reason, column_name FROM {_parse_lines(by_name=False)} WHERE reason IS NOT NULL"""

CSV_MATCH_BY_NAME = (
    f"SELECT {_TYPED_COLUMNS} FROM {_parse_lines(by_name=True)} WHERE reason IS NULL"
)

CSV_AUTO_INGEST = f"""
    SELECT file_name, count(*) - count(reason) AS rows_loaded, count(reason) AS rows_rejected,
           count(DISTINCT applicant_id) FILTER (reason IS NULL) AS n_applicants
    FROM {_parse_lines(by_name=False)} GROUP BY ALL"""

CSV_LOAD_AND_PURGE = f"""
    SELECT file_name, coalesce(rows_loaded, 0) AS rows_loaded, coalesce(rows_rejected, 0) AS rows_rejected, in_stage
    FROM (SELECT file_name, min(landed_at) >= DATE '2024-01-21' AS in_stage FROM bureau_extract_lines GROUP BY ALL)
    LEFT JOIN ({CSV_AUTO_INGEST}) USING (file_name)"""
