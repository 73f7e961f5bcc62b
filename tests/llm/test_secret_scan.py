"""All credentials in this module are synthetic test data."""

import random
import re
import string

from eventlake.llm import queries
from eventlake.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.corpus import (
    LONG_TEXT,
    sort_rows,
    create_df,
    generate_prose,
    read_rows,
    result,
    sha256,
    write_data_folder,
)

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
HEX = "0123456789abcdef01234567"


def generate_random_string(seed, size, alphabet=string.ascii_letters + string.digits):
    return "".join(random.Random(seed).choices(alphabet, k=size))


def reference_known_secrets(text):
    assignments = re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
    kinds = {
        "assign": ([m.span() for m in assignments if len(m[2]) >= 6], 6),
        "access": ([m.span() for m in re.finditer("AKIA[A-Z0-9]+", text)], 20),
        "hex": ([m.span() for m in re.finditer("[0-9a-f]+", text)], 24),
    }
    spans = sorted(
        (start, rank, kind, end)
        for rank, (kind, (matches, min_length)) in enumerate(kinds.items())
        for start, end in matches
        if end - start >= min_length
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    return (
        *(sum(span[2] == kind for span in spans) for kind in kinds),
        sha256(serialized),
        serialized,
    )


def assert_known_secrets_detected(spark, data_dir):
    actual = [
        (
            *row[:-1],
            ",".join(span for span in row[-1].split(",") if "novel" not in span),
        )
        for row in result(queries.secret_spans(spark, data_dir), "*")
    ]
    rows = read_rows(data_dir, "documents")
    assert sort_rows(actual) == sort_rows(
        (n, *reference_known_secrets(text or "")) for n, text in rows
    )


def find_novel_secrets(spark, texts):
    secrets_df = find_secrets(create_df(spark, "documents", list(enumerate(texts))))
    return [
        [
            texts[n][span["start"] : span["end"]]
            for span in spans
            if span["kind"] == "novel"
        ]
        for n, spans in sorted(result(secrets_df, "doc_id", "secrets"))
    ]


def test_known_formats_match_reference_regexes(spark, corpus_dir):
    assert_known_secrets_detected(spark, corpus_dir)


def test_known_format_edge_cases(spark, tmp_path):
    parts = [
        "Token",
        "API_KEY",
        "apikey",
        "passwd",
        "to\u212aen",
        "ſecret",
        "=",
        ": ",
        "'",
        '"',
    ]
    parts += ["short", "longer", HEX, HEX[1:], "AKIA" + "Q" * 15, "7", "😀", " ", "\n"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=12)) for _ in range(2000)] + [
        f"{LONG_TEXT} {HEX}"
    ]
    assert_known_secrets_detected(
        spark, write_data_folder(tmp_path, documents=enumerate(texts))
    )


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    rows = [(1, f'😀 Token = "{HEX}" password=short')]
    spans = "assign:2:35,hex:11:35"
    spans_df = queries.secret_spans(spark, write_data_folder(tmp_path, documents=rows))
    assert result(spans_df, "*") == sort_rows([(1, 1, 0, 1, sha256(spans), spans)])
    value_spans = find_secrets(create_df(spark, "documents", rows)).first().secrets
    assert value_spans == [("assign", 11, 35), ("hex", 11, 35)]


def test_detects_high_entropy_strings_in_sensitive_contexts(spark):
    templates = [
        "Authorization: Bearer {}",
        'signingKey("{}")',
        "postgres://admin:{}@db",
        "My key is {0}. Again, that is {0}.",
    ]
    secrets = [generate_random_string(n, 20 + n) for n in range(60)] + [
        generate_random_string(1, 64, "0123456789ABCDEF")
    ]
    texts = [
        f"{generate_prose(n, n % 3 * 40)} {templates[n % 4].format(secret)} {generate_prose(-n, n % 2 * 40)}"
        for n, secret in enumerate(secrets)
    ]
    assert find_novel_secrets(spark, texts) == [
        [secret] * text.count(secret) for secret, text in zip(secrets, texts)
    ]


def test_detects_every_line_of_pem_key(spark):
    lines = [generate_random_string(n, 64) for n in range(6)]
    assert find_novel_secrets(
        spark, ["\n".join(["-----BEGIN PRIVATE KEY-----", *lines])]
    ) == [lines]


def test_detects_and_redacts_multipart_values_at_any_distance_from_keyword(spark):
    templates = [
        "Authorization: Bearer {}.{}.{}",
        "Authorization: Bearer " + "x" * 40 + ".{}.{}.{}",
        'keys = ["{}", "{}", "{}"]',
        'keys = [\n"short",\n"{}", # first\n"short",\nb"{}",\n"{}"]',
        "keys:\n- short\n- old: {}\n  new: {}\n\n- next: {}",
        "The keys that we agreed on at the meeting last week are {}, then {} and at last {}.",
        "    -----BEGIN PRIVATE KEY-----\r\n    {}\r\n    {}\r\n    {}",
        "> my key\n> {}\n> {}\n> {}",
        '"my key\\n" +\n"{}\\n" +\n"{}\\n" +\n"{}\\n"',
        "-----BEGIN PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\nComment: none\n\n{}\n{}\n{}",
    ]
    parts = [generate_random_string(n, 64) for n in range(3)]
    texts = [template.format(*parts) for template in templates]
    assert find_novel_secrets(spark, texts) == [parts] * len(texts)
    redacted_df = redact_secrets(
        create_df(spark, "documents", list(enumerate(texts))), placeholder="?"
    )
    assert result(redacted_df, "text") == sort_rows(
        (template.format(*"???"),) for template in templates
    )


def test_ignores_strings_before_keyword_or_after_its_value(spark):
    snippets = [
        "key = load_default_client_configuration()",
        'keys = [\n"short",\n]',
        "keys:\n  - short",
        "-----BEGIN PRIVATE KEY-----\nshort\n-----END PRIVATE KEY-----",
    ]
    prefix = generate_random_string(1, 30)
    suffix = generate_random_string(2, 30)
    texts = [
        f"{prefix} {snippet}\n{generate_prose(1, 20)}\n  video {suffix}"
        for snippet in snippets
    ]
    assert find_novel_secrets(spark, texts) == [[]] * len(texts)


def test_ignores_identifiers_placeholders_and_non_sensitive_contexts(spark):
    texts = [
        "key = load_default_client_configuration()",
        "Authorization: Bearer INSERT_YOUR_ACCESS_TOKEN_HERE",
        "auth(DefaultCredentialsProviderFactory)",
        "key: xxxxxxxxxxxxxxxxxxxxxxxx",
        "def quokka_zephyr(): ...\ndef jinxed_vortex(): ...\nkey = quokka_zephyr_jinxed_vortex",
        f"The monkey watched video {generate_random_string(1, 30)}",
    ]
    texts += [
        f"{generate_prose(1, 60)}\n{text}\n{generate_prose(2, 60)}" for text in texts
    ]
    assert find_novel_secrets(spark, texts) == [[]] * len(texts)


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    rows = [
        (1, f'ä token="{HEX}" ö {HEX}'),
        (
            1,
            f"Bearer {generate_random_string(1, 20)}{generate_random_string(2, 24, HEX)}",
        ),
        (None, "nothing here"),
        (2, ""),
        (3, None),
    ]
    redacted_df = redact_secrets(create_df(spark, "documents", rows), placeholder="?")
    assert result(redacted_df, "doc_id", "text", "secrets") == sort_rows(
        (*row, "extra") for row in [(1, 'ä token="?" ö ?'), (1, "Bearer ?"), *rows[2:]]
    )
