"""DuckDB reference queries for ``fourfold.plans.feeds``."""

from fourfold.sources.sensor_layout import FEATURES, FIELDS


def _parse_decimal_sql(expr: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"try_cast(trim({expr}, ' ') AS DOUBLE)"
    return (
        f"CASE WHEN regexp_full_match(trim({expr}, ' '), '{pattern}') AND isfinite({value}) "
        f"THEN {value} END"
    )


def _parse_integer_sql(expr: str, sql_type: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({expr}, ' '), '[+-]?[0-9]+') "
        f"THEN try_cast(trim({expr}, ' ') AS {sql_type}) END"
    )


_FEATURE_FIELD_EXPRS = {name: f"f[{FIELDS.index(name) + 1}]" for name in FEATURES}

_PARSED_OBSERVATIONS = f"""
SELECT file_name, f[1] AS grp, {_parse_decimal_sql("f[2]")} AS value,
       CASE WHEN len(f) < 2 THEN 'width' WHEN value IS NULL THEN 'number' END AS reason
FROM (SELECT file_name, string_split(line, ',') AS f FROM observation_lines)
"""

_PARSED_RATINGS = f"""
SELECT file_name, {_parse_integer_sql("f[1]", "BIGINT")} AS user_id, {_parse_integer_sql("f[2]", "BIGINT")} AS item_id,
       {_parse_decimal_sql("f[3]")} AS score,
       CASE WHEN len(f) < 3 THEN 'width'
            WHEN user_id IS NULL OR item_id IS NULL OR score IS NULL THEN 'number' END AS reason
FROM (SELECT file_name, string_split(line, '::') AS f FROM rating_lines)
"""

_HAS_INVALID_FEATURE = " OR ".join(
    f"({name} IS NULL AND {expr} <> 'NaN')"
    for name, expr in _FEATURE_FIELD_EXPRS.items()
)
_PARSED_SENSOR_LOGS = rf"""
SELECT file_name,
       try_cast(regexp_extract(file_name, 'subject([0-9]{{1,9}})\.dat$', 1) AS BIGINT) AS subject,
       {_parse_integer_sql("f[2]", "INTEGER")} AS activity,
       {", ".join(f"{_parse_decimal_sql(expr)} AS {name}" for name, expr in _FEATURE_FIELD_EXPRS.items())},
       CASE WHEN subject IS NULL THEN 'name' WHEN len(f) <> 54 THEN 'width'
            WHEN activity IS NULL OR {_HAS_INVALID_FEATURE} THEN 'number' END AS reason
FROM (SELECT file_name, string_split(line, ' ') AS f FROM sensor_lines)
"""

_VALID_ROWS_TEMPLATE = "SELECT * EXCLUDE (reason) FROM ({}) WHERE reason IS NULL"

READ_OBSERVATION_FILES = _VALID_ROWS_TEMPLATE.format(_PARSED_OBSERVATIONS)
READ_RATING_FILES = _VALID_ROWS_TEMPLATE.format(_PARSED_RATINGS)
READ_SENSOR_FILES = _VALID_ROWS_TEMPLATE.format(_PARSED_SENSOR_LOGS)
READ_CORPUS_FILES = "SELECT file_name, line FROM corpus_lines"

VALIDATE_INPUT_FILES = f"""
SELECT feed, file_name, count(*) AS n_lines,
       count(*) FILTER (reason IS NULL) AS n_accepted,
       count(*) FILTER (reason = 'name') AS n_bad_name,
       count(*) FILTER (reason = 'width') AS n_bad_width,
       count(*) FILTER (reason = 'number') AS n_bad_number
FROM (SELECT 'observation' AS feed, file_name, reason FROM ({_PARSED_OBSERVATIONS})
      UNION ALL SELECT 'rating', file_name, reason FROM ({_PARSED_RATINGS})
      UNION ALL SELECT 'sensor', file_name, reason FROM ({_PARSED_SENSOR_LOGS}))
GROUP BY feed, file_name
"""

SPLIT_DOCUMENT_LINES = r"""
SELECT doc_id, (place - 1)::INTEGER AS line_no, line
FROM (SELECT doc_id, len(parts) AS n_parts, unnest(parts) AS line,
             generate_subscripts(parts, 1) AS place
      FROM (SELECT doc_id, regexp_split_to_array(text, '\r\n|\r|\n') AS parts FROM documents))
WHERE place < n_parts OR line <> ''
"""
