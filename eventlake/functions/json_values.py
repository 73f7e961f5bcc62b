"""Strict JSON parsing, with accessors and type checks for the parsed values.

Each message is parsed once into a variant, which preserves JSON types and distinguishes a missing
key (SQL null) from a JSON null. These functions take and return SQL strings: validation rules
combine hundreds of them, and a string needs one JVM call where Column objects would need thousands.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from eventlake.functions import json_limits as limits
from eventlake.schemas import is_lenient

PARSED_COL = "_parsed"
TRUNCATED_COL = "_abridged"
DATA_TEXT_SQL = "cast(data AS string)"

_JSON_COL = "_json"
_LONG_STRINGS_COL = "_long_strings"
_NUMBER_LITERALS_COL = "_spelt"
# Prefixes each literal in ``_NUMBER_LITERALS_COL``. Unambiguous: no message contains its own hash.
_NUMBER_MARKER_SQL = "concat(xxhash64(data), '#')"

_PLAIN_DECIMAL_PATTERN = r"^-?\d+(\.\d+)?\z"
_INTEGRAL_DECIMAL_PATTERN = r"^(-?\d+)(\.0+)?\z"
# A variant may lose the exact value or type of a number with an exponent or very many digits.
_INEXACT_NUMBER_PATTERN = r"[:,\[]\s*+-?+\d(?:\d{18}|\d*+(?:\.\d{19}|\.?+\d*+[eE]))"
_NEXT_NUMBER_PATTERN = rf'\G((?:{limits.STRING_PATTERN}|[^-\d"]++)*+)([-+.\deE]++)'

_SURROGATE_PATTERN = r"\\u[dD][89a-fA-F]\p{XDigit}{2}"
# Group 1 captures everything since the previous match, consuming one escape sequence at a time.
_LONE_SURROGATE_PATTERN = rf"\G((?:[^\\]++|{limits.SURROGATE_PAIR_PATTERN}|(?!{_SURROGATE_PATTERN})\\.)*+){_SURROGATE_PATTERN}"

# Maps Spark type name prefixes to JSON types.
_JSON_TYPES = {
    "STR": "string",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "VOI": "null",
    "ARR": "array",
    "OBJ": "object",
}


def parse_json(messages: DataFrame) -> DataFrame:
    """Add ``PARSED_COL``, which is null unless ``data`` is UTF-8 containing exactly one JSON value.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    text is wrapped in an array with its own hash as a sentinel second element. The sentinel is
    only found at that index if the text was exactly one value.

    Text exceeding the parser's limits is truncated first and flagged in ``TRUNCATED_COL``.
    """
    sentinel = "concat(',', xxhash64(data))"
    shortened = f"array({limits.replace_long_strings('_text')})"
    long_strings = f"if({TRUNCATED_COL}, {limits.build_long_string_map('_text')}, NULL) AS {_LONG_STRINGS_COL}"
    truncated = f"transform({shortened}, _short -> {limits.flatten_deep_json('_short', sentinel)})[0]"
    wrapped = f"if({TRUNCATED_COL}, concat('[', {truncated}, ']'), concat('[', _text, {sentinel}, ']'))"
    parsable = (
        f"if({TRUNCATED_COL}, {limits.round_long_numbers(_JSON_COL)}, {_JSON_COL})"
    )
    has_sentinel = "try_variant_get(_sealed, '$[1]', 'bigint') = xxhash64(data)"
    return (
        messages.selectExpr(
            "*",
            f"if(is_valid_utf8({DATA_TEXT_SQL}), {_replace_lone_surrogates()}, NULL) AS _text",
        )
        .selectExpr("*", f"{limits.exceeds_limits('_text')} AS {TRUNCATED_COL}")
        .selectExpr("* EXCEPT (_text)", long_strings, f"{wrapped} AS {_JSON_COL}")
        .selectExpr("*", f"try_parse_json({parsable}) AS _sealed")
        .selectExpr(
            "* EXCEPT (_sealed)", f"if({has_sentinel}, _sealed, NULL) AS {PARSED_COL}"
        )
    )


def with_number_literals(parsed_df: DataFrame, condition: str) -> DataFrame:
    """Add the column read by ``get_number_literal``, populated for rows matching ``condition``."""
    return parsed_df.withColumn(
        _NUMBER_LITERALS_COL,
        F.expr(f"if({condition}, {_parse_numbers_as_strings()}, NULL)"),
    )


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def listed(values: Iterable[str]) -> str:
    return ", ".join(map(quoted, values))


def case_when(
    branches: Iterable[tuple[str, object]], otherwise: object = "NULL"
) -> str:
    """Build a CASE expression from (condition, result) pairs, evaluated in order."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END"


def map_lookup(key: str, mapping: dict[str, str]) -> str:
    """Look up ``key`` in a constant string map; null if it is not found."""
    return f"try_element_at(map({', '.join(map(listed, mapping.items()))}), {key})"


def get_path(*keys: str, as_type: str = "variant") -> str:
    """Extract the value at path ``keys`` in the parsed message; null if not castable to ``as_type``."""
    path = "".join(f".{key}" for key in keys)
    return f"try_variant_get({PARSED_COL}, '$[0]{path}', '{as_type}')"


def build_extraction_schema(data_type: DataType, string_as: str = "binary") -> str:
    """Build a DDL schema shaped like ``data_type``: binary for strings, variant for other leaves.

    A variant is copied and converted on every access, so strings are extracted only once. The
    binary field is null for non-string values, which ``get_path`` can still read. Strings remain
    variants in lenient fields and inside arrays, which ``get_path`` cannot index.
    """
    if isinstance(data_type, StructType):
        fields = [
            f"`{f.name}`: {build_extraction_schema(f.dataType, 'variant' if is_lenient(f) else string_as)}"
            for f in data_type
        ]
        return f"struct<{', '.join(fields)}>"
    if isinstance(data_type, ArrayType):
        return f"array<{build_extraction_schema(data_type.elementType, 'variant')}>"
    return string_as if isinstance(data_type, StringType) else "variant"


def json_type(value: str) -> str:
    """Return the JSON type (string, number, boolean, null, array or object); SQL null if absent."""
    return map_lookup(f"substr(schema_of_variant({value}), 1, 3)", _JSON_TYPES)


def get_number_literal(*segments: str) -> str:
    """Return the original text of the number at a path, given as SQL segments like ``'.items'``.

    The result is null for messages whose variant represents all numbers exactly.
    """
    path = f"concat({', '.join([quoted('$[0]'), *segments])})"
    return f"substring_index(try_variant_get({_NUMBER_LITERALS_COL}, {path}, 'string'), '#', -1)"


def is_integer(value: str, literal: str = "NULL") -> str:
    """Check for a number with no fraction or exponent. Values beyond 64 bits need ``literal``."""
    is_integer_literal = (
        rf"{json_type(value)} = 'number' AND {literal} RLIKE r'^-?\d+\z'"
    )
    return f"(schema_of_variant({value}) = 'BIGINT' OR ({is_integer_literal}) IS TRUE)"


def is_missing(value: str) -> str:
    """Check whether ``value`` is absent or JSON null."""
    return f"({value} IS NULL OR is_variant_null({value}))"


def is_truthy(value: str) -> str:
    """Check that ``value`` is not absent, null, false, zero, or an empty string, array or object."""
    non_string_check = (
        f"{as_text(value)} NOT IN ('false', '0', '0.0', '-0.0', '[]', '{{}}')"
    )
    return f"coalesce({as_string(value)} != '', {non_string_check}, false)"


def as_text(value: str) -> str:
    """Cast to string, leaving strings unquoted and serialising other values as JSON."""
    return f"try_cast({value} AS string)"


def format_float(value: str) -> str:
    """Format a floating-point number in conventional notation: 1.0, 12345678.5, 1e+30."""
    number = f"try_cast({value} AS double)"
    use_fixed_point = f"{number} = 0 OR abs({number}) >= 1e-4 AND abs({number}) < 1e16"
    fixed_point = f"format_number({number}, '0.0{'#' * 20}')"
    scientific = (
        rf"replace(regexp_replace(string({number}), r'(\.0)?E', 'e+'), '+-', '-')"
    )
    return f"if({use_fixed_point}, {fixed_point}, {scientific})"


def as_string(value: str) -> str:
    """Extract a JSON string; null for other types, since only strings can be cast to binary."""
    return f"string(try_cast({value} AS binary))"


def as_boolean(value: str) -> str:
    """Extract a JSON boolean; null for other types, including numbers and strings."""
    return f"if(schema_of_variant({value}) = 'BOOLEAN', try_cast({value} AS boolean), NULL)"


def as_double(value: str) -> str:
    """Cast a number or a plain decimal string such as "-12.50" to double; null otherwise."""
    is_number = f"{json_type(value)} = 'number'"
    is_decimal = f"{as_string(value)} RLIKE {quoted(_PLAIN_DECIMAL_PATTERN)}"
    return f"if({is_number} OR {is_decimal}, try_cast({value} AS double), NULL)"


def as_long(value: str, literal: str) -> str:
    """Like ``as_double``, but for 64-bit integral values: 3.0 and 3e2 are accepted, 1.5 is not.

    Values that the variant stores as doubles are computed from the original ``literal`` instead.
    """
    integer_part = (
        f"regexp_extract({as_text(value)}, {quoted(_INTEGRAL_DECIMAL_PATTERN)}, 1)"
    )
    digits = "trim(TRAILING '0' FROM replace(parts[0], '.'))"
    exponent = "coalesce(try_cast(get(parts, 1) AS double), 0)"
    n_zeros = (
        f"{exponent} + length(substring_index(parts[0], '.', 1)) - length({digits})"
    )
    expanded = case_when(
        [
            ("parts[0] NOT RLIKE '[1-9]'", "'0'"),
            (
                f"abs({n_zeros} - 9) <= 9",
                f"concat({digits}, repeat('0', int({n_zeros})))",
            ),
        ]
    )
    exact = f"transform(array(split({literal}, '[eE]')), parts -> {expanded})[0]"
    return case_when(
        [
            (f"schema_of_variant({value}) = 'BIGINT'", f"try_cast({value} AS bigint)"),
            (f"schema_of_variant({value}) = 'DOUBLE'", f"try_cast({exact} AS bigint)"),
        ],
        otherwise=f"try_cast({integer_part} AS bigint)",
    )


def restore_long_string(text: str) -> str:
    """Resolve a placeholder to its original long string, leaving other strings unchanged."""
    return f"coalesce(try_element_at({_LONG_STRINGS_COL}, {text}), {text})"


def null_if_truncated(text: str) -> str:
    """Return text or JSON extracted from the parsed message; null if any of it was omitted."""
    return f"if({TRUNCATED_COL} AND contains({text}, '{limits.PLACEHOLDER_PREFIX}'), NULL, {text})"


def to_compact_json(*keys: str, without: Iterable[str] = ()) -> str:
    """Serialise the object at path ``keys`` as compact JSON with unique keys and exact numbers."""
    path = "".join(f".{key}" for key in keys)

    def serialise_object(message: str) -> str:
        fields = f"try_variant_get({message}, '$[0]{path}', 'map<string, variant>')"
        if without:
            fields = (
                f"map_filter({fields}, (name, _) -> name NOT IN ({listed(without)}))"
            )
        return f"to_json({fields})"

    marker_pattern = f"""concat('"', {_NUMBER_MARKER_SQL}, '([^"]*)"')"""
    exact = f"regexp_replace({serialise_object(_parse_numbers_as_strings())}, {marker_pattern}, '$1')"
    return f"coalesce({exact}, {serialise_object(PARSED_COL)})"


def to_json_line() -> str:
    """Return a valid message's original JSON without line breaks or unnecessary Unicode escapes."""
    chunk_pattern = (
        r"(?:\\u....){1,1000000}+(?:\\u[dD][c-fC-F]..)?|(?:[^\\]++|\\[^u])++"
    )
    single_line = rf"translate({_replace_lone_surrogates()}, '\r\n', '')"
    reencoded = """to_json(from_json(concat('["', part, '"]'), 'array<string>'))"""
    normalised = rf"if(startswith(part, r'\u'), regexp_extract({reencoded}, r'(?s)^..(.*)..\z', 1), part)"
    chunks = f"regexp_extract_all({single_line}, r'{chunk_pattern}', 0)"
    return f"array_join(transform({chunks}, part -> {normalised}), '')"


def append_members(json_object: str, *members: str) -> str:
    """Append the non-null ``members``, or arrays of members, to a JSON object string.

    Each member must start with a comma. Appended members come last, so they override duplicate keys.
    """
    unclosed = rf"regexp_replace({json_object}, r'\}}\s*\z', '')"
    return f"concat({unclosed}, concat_ws('', {', '.join(members)}), '}}')"


def _parse_numbers_as_strings() -> str:
    """Reparse the message with numbers as marker-prefixed strings; null if all are already exact."""
    replacement = f"""concat('$1"', {_NUMBER_MARKER_SQL}, '$2"')"""
    parsed = f"try_parse_json(regexp_replace({_JSON_COL}, {quoted(_NEXT_NUMBER_PATTERN)}, {replacement}))"
    return f"if({PARSED_COL} IS NOT NULL AND {_JSON_COL} RLIKE {quoted(_INEXACT_NUMBER_PATTERN)}, {parsed}, NULL)"


def _replace_lone_surrogates() -> str:
    """Replace each escaped lone surrogate in the payload with the Unicode replacement character."""
    sanitised = f"regexp_replace({DATA_TEXT_SQL}, {quoted(_LONE_SURROGATE_PATTERN)}, '$1\N{REPLACEMENT CHARACTER}')"
    return rf"if(contains({DATA_TEXT_SQL}, r'\u') AND {DATA_TEXT_SQL} RLIKE r'\\u[dD]', {sanitised}, {DATA_TEXT_SQL})"
