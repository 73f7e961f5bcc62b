import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    generate_low_quality_text,
    generate_prose,
    write_data_folder,
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    """A corpus with nulls in every column, duplicate rows and ids, and empty and very long texts."""
    regular_docs = [
        (
            n,
            (
                generate_low_quality_text(n, 60)
                if n % 4 == 0
                else generate_prose(n, 30 + n)
            ),
        )
        for n in range(100, 180)
    ]
    # Fake credential for testing.
    doc_with_secret = (
        200,
        generate_prose(200, 40)
        + ' 😀 TOKEN = "0123456789abcdef0123456789abcdef" '
        + generate_prose(2, 9),
    )
    labels = [(n, int(n % 4 != 0)) for n, _ in regular_docs]
    return write_data_folder(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=[*EDGE_CASE_DOCUMENTS, *regular_docs, doc_with_secret],
        labels=[
            *labels,
            (101, 1),
            (102, 0),
            (None, 1),
            (103, None),
            (999, 0),
            (1, 1),
            (7, 1),
        ],
        benchmark=[
            (1, generate_prose(105, 20)),
            (1, generate_prose(105, 20)),
            (10, "ONE!"),
            (2, "one"),
            (3, None),
            (4, "..."),
            (None, generate_prose(106, 15)),
            (5, LONG_TEXT[50_000:53_000]),
        ],
        pages=[
            (1, None),
            (2, ""),
            (2, ""),
            (None, "https://Example.COM/en/a"),
            (3, "http://a.net/es/" + "x" * 2_000_000),
            (4, "example.com/en/"),
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["shop", "odd_corpus", "empty_corpus"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)
