"""Rewrite standard JSON that exceeds the limits of Spark's parser so that it can be parsed.

The parser rejects very long strings, keys and numbers, and its recursion overflows the executor
stack on deeply nested input. These rare documents are truncated without recursion, and the result
is valid if and only if the original is. As in ``json_values``, these functions build SQL strings.
"""

MAX_DEPTH = 256
# Prefix of every placeholder that replaces omitted content.
PLACEHOLDER_PREFIX = "eventlake:omitted:"
# Always matches after an opening quote, so no input is scanned twice.
STRING_PATTERN = r'"(?:[^"\\]++|\\[\s\S]?)*+"?'
SURROGATE_PAIR_PATTERN = r"\\u[dD][89abAB]..\\u[dD][c-fC-F].."

# Limits enforced by Spark's JSON parser.
_PARSER_MAX_DEPTH = 1000
_MAX_NUMBER_LENGTH = 1000
_MAX_KEY_LENGTH = 50_000
MAX_STRING_LENGTH = 20_000_000

_NUMBER_PATTERN = r"^-?(0|[1-9]\d*+)(\.\d++)?([eE][-+]?\d++)?\z"
_IS_LONG_STRING = f"""octet_length(token) > {_MAX_KEY_LENGTH} AND token LIKE '"%"' """
_IS_OPENING_BRACKET = "left(piece.text, 1) IN ('[', '{')"


def exceeds_limits(text: str) -> str:
    """Check whether ``text`` may need truncation. Typical inputs short-circuit on length."""
    max_length = f"if(endswith(token, ':'), {_MAX_KEY_LENGTH}, {MAX_STRING_LENGTH})"
    strings = _extract_matches(text, STRING_PATTERN + r"(?:\s*+:)?")
    checks = {
        2 * MAX_DEPTH: _is_too_deep(text),
        _MAX_NUMBER_LENGTH: rf"{text} RLIKE r'(?<!\d)\d{{{_MAX_NUMBER_LENGTH // 4}}}'",
        _MAX_KEY_LENGTH: f"exists({strings}, token -> octet_length(token) > {max_length})",
    }
    length = f"octet_length({text})"
    return " OR ".join(
        f"({length} > {size} AND {check})" for size, check in checks.items()
    )


def decode_json_string(token: str) -> str:
    """Decode a JSON string of any length in chunks; null if it is invalid."""
    chunk_pattern = rf"(?s)(?:{SURROGATE_PAIR_PATTERN}|\\u....|\\?.){{1,1000000}}+"
    chunks = _extract_matches(f"substr({token}, 2, length({token}) - 2)", chunk_pattern)
    json_array = f"""concat('["', array_join({chunks}, '","'), '"]')"""
    return f"array_join(from_json({json_array}, 'array<string>'), '')"


def replace_long_strings(text: str) -> str:
    """Replace each long, valid string or key with a short placeholder."""
    is_long = f"{_IS_LONG_STRING} AND {decode_json_string('token')} IS NOT NULL"
    return _replace_tokens(
        text, is_long, f"""concat('"', {_make_placeholder('token')}, '"')"""
    )


def build_long_string_map(text: str) -> str:
    """Build a map from ``replace_long_strings`` placeholders to the decoded original strings."""
    tokens = (
        f"filter({_extract_matches(text, STRING_PATTERN)}, token -> {_IS_LONG_STRING})"
    )
    entry = f"struct({_make_placeholder('token')}, {decode_json_string('token')})"
    return f"map_from_entries(transform(array_distinct({tokens}), token -> {entry}))"


def round_long_numbers(text: str) -> str:
    """Round each long, valid number literal to the nearest double."""
    is_long = f"octet_length(token) > {_MAX_NUMBER_LENGTH // 2} AND token RLIKE r'{_NUMBER_PATTERN}'"
    return _replace_tokens(
        text, is_long, "replace(string(double(token)), 'Infinity', '1e999')"
    )


def flatten_deep_json(text: str, suffix: str) -> str:
    """Truncate ``text`` at ``MAX_DEPTH``, then append ``suffix`` and each deeper array or object.

    The text is split before each bracket. A segment's depth is derived from its overall index and
    its index among opening or closing segments. Sorting by depth groups each container's segments.
    """
    non_bracket_pattern = rf"(?:{STRING_PATTERN}|[^\[\]{{}}\x22]++)*+"
    segments = _extract_matches(text, rf"[\[\]{{}}]{non_bracket_pattern}")
    indexed_segments = (
        f"transform({segments}, (text, n) -> named_struct('n', n, 'text', text))"
    )

    def build_entry(depth: str, content: str, position: str = "piece.n") -> str:
        fields = f"'level', greatest({depth}, {MAX_DEPTH}), 'n', {position}, 'text', {content}"
        return f"named_struct({fields})"

    def flat_map_segments(predicate: str, *entries: str) -> str:
        filtered = f"filter({indexed_segments}, piece -> {predicate})"
        return (
            f"flatten(transform({filtered}, (piece, k) -> array({', '.join(entries)})))"
        )

    open_depth = "2 * k - piece.n + 1"
    close_depth = "piece.n - 2 * k"
    is_deep = f"{open_depth} > {MAX_DEPTH}"
    openings = flat_map_segments(
        _IS_OPENING_BRACKET,
        build_entry(
            f"{open_depth} - 1", f"""if({is_deep}, '["{PLACEHOLDER_PREFIX}"]', '')"""
        ),
        build_entry(open_depth, f"concat(if({is_deep}, ',', ''), piece.text)"),
    )
    closings = flat_map_segments(
        f"NOT {_IS_OPENING_BRACKET}",
        build_entry(
            close_depth, f"if({close_depth} > {MAX_DEPTH}, left(piece.text, 1), '')"
        ),
        build_entry(
            f"{close_depth} - 1",
            f"substr(piece.text, if({close_depth} > {MAX_DEPTH}, 2, 1))",
        ),
    )
    start = build_entry(
        "0", f"regexp_extract({text}, r'^{non_bracket_pattern}', 0)", position="-1"
    )
    end = build_entry("0", suffix, position=str(2**31 - 1))
    return f"array_join(sort_array(concat({openings}, {closings}, array({start}, {end}))).text, '')"


def _extract_matches(text: str, pattern: str) -> str:
    return f"regexp_extract_all({text}, r'{pattern}', 0)"


def _make_placeholder(token: str) -> str:
    return f"concat('{PLACEHOLDER_PREFIX}', sha2({token}, 256))"


def _replace_tokens(text: str, condition: str, replacement: str) -> str:
    tokens = _extract_matches(text, STRING_PATTERN + r'|[-\d][-+.\deE]*+|[^-\d"]++')
    return f"array_join(transform({tokens}, token -> if({condition}, {replacement}, token)), '')"


def _is_too_deep(text: str) -> str:
    """Check whether ``text`` has over ``MAX_DEPTH`` opening brackets and is malformed or too deep.

    Few inputs have that many. Those that do are wrapped in enough extra arrays that any nesting
    beyond ``MAX_DEPTH`` hits the parser's own depth limit.
    """
    padding = _PARSER_MAX_DEPTH - MAX_DEPTH
    bracket_count = (
        f"octet_length({text}) - octet_length(replace(replace({text}, '['), '{{'))"
    )
    depth_probe = f"json_array_length(concat(repeat('[', {padding}), {text}, repeat(']', {padding})))"
    return f"{bracket_count} > {MAX_DEPTH} AND {depth_probe} IS NULL"
