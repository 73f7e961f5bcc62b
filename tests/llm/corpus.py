"""Synthetic texts and data folders for testing the corpus operators."""

import hashlib
import random
import re
import string
import zlib

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": pa.schema({"doc_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema({"page_id": pa.int64(), "url": pa.string()}),
}

# Names of the operators' output and intermediate columns.
CONFLICTING_COLUMNS = """
    a b bits bucket class cold component_id contaminated count decoded digest edges held_out hits
    host ids kept key line lines n_tokens n_words node number offsets path quality rest row rule
    score secrets shingles terms trains variant verdict weight x
""".split()

_SYLLABLES = "ba de fi go hu ja ke li mo nu ña ör pe ri so tü".split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(seed, n_words):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_prose(seed, n_words):
    """Generate synthetic text with ten words per sentence and forty words per line."""
    words = generate_words(seed, n_words)
    sentences = [
        " ".join(words[n : n + 10]).capitalize() + "." for n in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[n : n + 4]) for n in range(0, len(sentences), 4)
    )


def generate_low_quality_text(seed, n_words):
    """Generate symbol-heavy, all-caps or repetitive text, depending on the seed."""
    words = generate_words(seed, n_words)
    variants = [
        " ".join(f"{word}###" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(words[:1] * n_words),
    ]
    return variants[seed % 3]


# Exceeds the size of one text block.
LONG_TEXT = generate_prose("long", 200_000)

EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "One"),
    (5, "one"),
    (6, "ÄÖ\u00a0nbsp \u2028 \x00 \x1c\x85 😀 漢字 İK <s> ▁▁ a  b"),
    (7, generate_prose(7, 80)),
    (7, generate_prose(7, 80)),
    (7, generate_prose(70, 90)),
    (None, generate_prose(7, 80)),
    (None, generate_prose(8, 60)),
    (None, None),
    (-5, "ha " * 300),
    (2**62, "x" * 5000),
    (9, LONG_TEXT),
    (10, "same line\n\nsame line\n \nsame line \nsame line"),
]


def table(name, rows):
    schema = SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(spark, name, rows, add_conflicting_columns=True):
    """Create a three-partition DataFrame, by default with extra columns to test name conflicts."""
    rows = table(name, rows)
    for column in CONFLICTING_COLUMNS if add_conflicting_columns else ():
        if column not in rows.column_names:
            rows = rows.append_column(
                column, pa.array(["extra"] * len(rows), pa.string())
            )
    return spark.createDataFrame(rows).repartition(3)


def write_data_folder(folder, **rows_by_table):
    for name in SCHEMAS:
        pq.write_table(
            table(name, rows_by_table.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder, name):
    return to_tuples(
        pq.read_table(f"{folder}/{name}.parquet", columns=SCHEMAS[name].names)
    )


def to_tuples(arrow_table):
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def sort_rows(rows):
    """Sort rows into a deterministic order that depends only on their values."""
    return sorted(rows, key=repr)


def result(df, *columns):
    return sort_rows(to_tuples(df.select(*columns).toArrow()))


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def in_fold(doc_id, n_folds, fold):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % n_folds == fold
