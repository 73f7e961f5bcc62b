import random

import pytest
import sentencepiece

from eventlake.llm import byte_pairs, queries
from eventlake.llm.byte_pairs import merge
from eventlake.llm.piece_encoding import decode_ids, encode_texts
from eventlake.llm.piece_model import read_model
from eventlake.llm.token_counts import count_tokens
from tests.llm.corpus import sort_rows, create_df, read_rows, result, sha256

TEXT_FRAGMENTS = [
    " ",
    "  ",
    " " * 19,
    "\n",
    "\t",
    "\r",
    "\x00",
    "\x07",
    "▁",
    "the",
    "ing",
    "A",
    "aaaa",
    ".",
]
TEXT_FRAGMENTS += [
    "12",
    "<s>",
    "<unk>",
    "<0x41>",
    "é",
    "e\u0301",
    "ﬁ",
    "①",
    "ｶ",
    "ﾞ",
    "㍿",
    "\u00a0",
    "¨",
]
TEXT_FRAGMENTS += [
    "\u200b",
    "\ufeff",
    "\ufffd",
    "漢",
    "𠀀",
    "😀",
    "\u1100",
    "\u1161",
    "\u11a8",
    "\u0323",
]


def generate_edge_case_texts(count):
    rng = random.Random(1)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(count)
    ]


def append_protobuf_field(message, field_number, payload):
    """Append a length-delimited field, overriding its existing value in the message."""
    size = len(payload)
    prefix = bytearray([field_number << 3 | 2])
    while size >= 0x80:
        prefix.append(size & 0x7F | 0x80)
        size >>= 7
    return message + prefix + bytes([size]) + payload


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_proto=read_model())


@pytest.fixture(
    params=[None, ("nmt_nfkc", True, True), ("nfkc_cf", False, False)], ids=str
)
def model_path(request, tmp_path):
    """Return the path to a model with the default normaliser or a precompiled character map."""
    model_proto = read_model()
    if request.param:
        rule_name, add_dummy_prefix, remove_extra_whitespaces = request.param
        normaliser = sentencepiece.SentencePieceNormalizer(
            rule_name=rule_name,
            add_dummy_prefix=add_dummy_prefix,
            escape_whitespaces=True,
            remove_extra_whitespaces=remove_extra_whitespaces,
        )
        model_proto = append_protobuf_field(
            model_proto, 3, normaliser.serialized_normalizer_spec()
        )
    (tmp_path / "pieces.model").write_bytes(model_proto)
    return str(tmp_path / "pieces.model")


def test_round_trips_match_sentencepiece(spark, corpus_dir, library):
    encoded = [
        (n, library.encode(text or ""))
        for n, text in read_rows(corpus_dir, "documents")
    ]
    round_trips_df = queries.piece_round_trips(spark, corpus_dir)
    assert result(
        round_trips_df, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    ) == sort_rows(
        (
            n,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(library.decode(ids) or ""),
        )
        for n, ids in encoded
    )


def test_token_counts_match_sentencepiece(spark, corpus_dir, library):
    texts = [(n, text or "") for n, text in read_rows(corpus_dir, "documents")]
    counts = [(n, len(text.encode()), len(library.encode(text))) for n, text in texts]
    actual = result(queries.token_counts(spark, corpus_dir), "*")
    assert actual == sort_rows((*row, row[-1] > 4096) for row in counts)


def test_edge_case_ids_offsets_and_counts_match_sentencepiece(spark, model_path):
    processor = sentencepiece.SentencePieceProcessor(model_file=model_path)
    documents = create_df(
        spark, "documents", list(enumerate(generate_edge_case_texts(3000)))
    )
    encoded_df = encode_texts(
        count_tokens(documents, model_path), model_path, round_trip=True
    )
    columns = ("text", "ids", "offsets", "n_tokens", "decoded")
    for text, ids, offsets, n_tokens, decoded in result(encoded_df, *columns):
        expected = processor.encode_as_offset_mapping(text.encode())
        assert (ids, n_tokens) == (expected["ids"], len(ids)), repr(text)
        assert list(zip(offsets, offsets[1:])) == expected["offsets"], repr(text)
        assert decoded == (processor.decode(ids) or "")


def test_decodes_stored_ids_without_source_text(spark, library):
    ids = library.encode("Grüße 😀")
    ids_df = spark.createDataFrame(
        [(ids,), ([None, *ids],), ([],), (None,)], "ids array<long>"
    )
    assert result(decode_ids(ids_df), "decoded") == [
        ("",),
        ("",),
        ("Grüße 😀",),
        ("Grüße 😀",),
    ]


def test_invalid_utf8_is_encoded_as_replacement_character(spark, library):
    invalid_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert result(encode_texts(invalid_df), "ids") == [(library.encode("a\ufffdb"),)]


def test_merge_prefers_lowest_rank_then_leftmost_pair():
    assert merge("aaa", {"aa": 1})[1][0] == 2
    assert merge("abc", {"ab": 2, "bc": 1})[1][0] == 1
    assert merge("abcd", {"ab": 2, "cd": 1, "abcd": 3})[0] == 3


def test_segment_cache_is_bounded_and_correct(monkeypatch):
    monkeypatch.setattr(byte_pairs, "_REMEMBERED_SEGMENTS", 10)
    cache = byte_pairs.SegmentCache(len)
    segments = ["x" * size for size in range(50)] * 2
    assert [cache[segment] for segment in segments] == list(map(len, segments))
    assert len(cache) <= 10


def test_rejects_non_bpe_models(tmp_path):
    (tmp_path / "unigram.model").write_bytes(
        append_protobuf_field(read_model(), 2, bytes([3 << 3, 1]))
    )
    with pytest.raises(ValueError, match="byte-pair"):
        read_model(str(tmp_path / "unigram.model"))
