"""Sanitize JSON to fit the limits of Spark's parser, which rejects an entire document if one value exceeds them."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    expr,
    least,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    struct,
    when,
)

# Maximum number length (in characters) and nesting depth that the parser accepts.
PARSER_LIMIT = 1000

_MAX_RETAINED_DEPTH = 100
_STRING = r'"(?:[^"\\]++|\\.)*+"?+'
_SHORT_NUMBER = rf"[-\d][-+.eE\d]{{0,{PARSER_LIMIT - 2}}}+(?![-+.eE\d])"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?"
_UP_TO_LONG_NUMBER = (
    rf'\G((?:{_STRING}|[^-"\d]++|{_SHORT_NUMBER})*+)({_NUMBER})(?=\s*[,\]}}])'
)
_BRACKET_OR_CONTENT = rf'(?s)(?:{_STRING}|[^"\[\]{{}}]++)++|.'


def enforce_parser_limits(
    json_text: Column, long_numbers_as_text: bool = True
) -> Column:
    """Rewrite JSON values that exceed the parser limits. Short inputs are returned without being scanned.

    Oversized numbers are quoted if ``long_numbers_as_text`` is set, and replaced with 0 otherwise. If the nesting is
    too deep, the inner levels are emptied; their content is only checked for balanced brackets.
    """
    replacement = '$1"$2"' if long_numbers_as_text else "$1 0"
    sanitized = regexp_replace(
        _truncate_deep_nesting(json_text), _UP_TO_LONG_NUMBER, replacement
    )
    return when(octet_length(json_text) > PARSER_LIMIT, sanitized).otherwise(json_text)


def _truncate_deep_nesting(json_text: Column) -> Column:
    tokens = regexp_extract_all(json_text, lit(_BRACKET_OR_CONTENT), 0)

    def track_depth(depth: Column, token: Column) -> Column:
        return when(depth > PARSER_LIMIT, depth).otherwise(depth + _depth_delta(token))

    def append_if_shallow(acc: Column, token: Column) -> Column:
        depth = acc["level"] + _depth_delta(token)
        appended = when(
            least(acc["level"], depth) < _MAX_RETAINED_DEPTH, concat(acc["kept"], token)
        )
        return struct(
            depth.alias("level"), appended.otherwise(acc["kept"]).alias("kept")
        )

    truncated = aggregate(
        tokens, expr("struct(0 AS level, '' AS kept)"), append_if_shallow
    )["kept"]
    return when(
        aggregate(tokens, lit(0), track_depth) > PARSER_LIMIT, truncated
    ).otherwise(json_text)


def _depth_delta(token: Column) -> Column:
    return when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)
