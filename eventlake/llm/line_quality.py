"""Classify lines as content or boilerplate, and flag mostly-content documents to keep.

Texts are split on newlines and line numbers are zero-based. Lines with no words are not labelled.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm import arrays
from eventlake.llm.blocks import Fields, sanitise_text, with_computed_fields
from eventlake.llm.chain_crf import ChainCrf, fit_chain_crf
from eventlake.llm.words import Words, byte_class
from eventlake.session import broadcast_if_small, materialise

_REPEAT_WIDTH = 8
_SEQUENCE_LINES = 32
# Minimum word count for a paragraph. A paragraph shared across texts is copied content, not boilerplate.
_PARAGRAPH_WORDS = 20
_N_FEATURES = 17
_ENDS_SENTENCE = byte_class(rb"[.?!\"]")


def generate_weak_line_labels(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 2000,
    min_texts: int = 5,
) -> DataFrame:
    """Build training examples for ``fit_line_model`` from document-level ``quality`` labels (0 or 1).

    Samples up to ``max_documents`` labelled documents by id hash. A line is labelled boilerplate if
    its document has quality 0, if it duplicates an earlier line, or if it is short and appears in
    at least ``min_texts`` distinct texts across the corpus.

    Labels containing nulls are ignored, and conflicting labels resolve to the lower value. For
    duplicate ids, the lexicographically smallest text is used.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    doc_labels = valid_labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    texts = documents.select("doc_id", sanitise_text().alias("text"))
    sample = texts.join(F.broadcast(sampled_labels), "doc_id").groupBy(
        "doc_id", "quality"
    )
    sample = materialise(sample.agg(F.min("text").alias("text")))

    exploded_lines = F.posexplode(F.split("text", "\n")).alias("number", "line")
    is_short = F.regexp_count("line", F.lit(r"\S+")) < _PARAGRAPH_WORDS
    lines = sample.select("doc_id", "quality", exploded_lines)
    lines = lines.withColumns({"is_short": is_short, "line": F.xxhash64("line")})
    corpus_lines = texts.withColumn("variant", F.xxhash64("text")).select(
        "variant", exploded_lines
    )
    corpus_lines = corpus_lines.select("variant", F.xxhash64("line").alias("line"))
    short_lines = lines.filter("is_short").select("line").distinct()
    occurrences = corpus_lines.join(broadcast_if_small(short_lines), "line")
    doc_frequencies = occurrences.groupBy("line").agg(
        F.count_distinct("variant").alias("n_texts")
    )
    doc_frequencies = broadcast_if_small(doc_frequencies)

    is_duplicate = (
        F.row_number().over(Window.partitionBy("doc_id", "line").orderBy("number")) > 1
    )
    is_boilerplate = (
        (F.col("quality") == 0) | is_duplicate | (F.col("n_texts") >= min_texts)
    )
    boilerplate_number = F.when(is_boilerplate, F.col("number"))
    labelled_lines = lines.join(doc_frequencies, "line", "left").withColumn(
        "number", boilerplate_number
    )
    boilerplate_by_doc = labelled_lines.groupBy("doc_id").agg(
        F.collect_list("number").alias("boilerplate_lines")
    )
    return sample.join(boilerplate_by_doc, "doc_id").select("text", "boilerplate_lines")


def fit_line_model(examples: DataFrame, *, max_sequences: int = 2000) -> ChainCrf:
    """Fit a linear-chain CRF on ``text`` and ``boilerplate_lines`` (line numbers; null means none).

    Texts are chunked into sequences of up to 32 lines, and up to ``max_sequences`` are sampled by
    hash for training. With no examples, the model classifies every line as content.
    """
    schema = "lines array<struct<features: array<double>, content: boolean>>"
    line_numbers = F.array_compact(F.col("boilerplate_lines").cast("array<long>"))
    featurised = with_computed_fields(
        examples, [sanitise_text(), line_numbers], _extract_labelled_features, schema
    )
    starts_expr = f"sequence(1, greatest(size(lines), 1), {_SEQUENCE_LINES})"
    chunks_expr = (
        f"transform({starts_expr}, first -> slice(lines, first, {_SEQUENCE_LINES}))"
    )
    sequences = featurised.selectExpr(f"explode({chunks_expr}) AS lines")
    sample = (
        sequences.orderBy(F.xxhash64("lines")).limit(max_sequences).toArrow()["lines"]
    )
    sample = sample.combine_chunks()
    features, is_content = sample.flatten().flatten()
    return fit_chain_crf(
        features.flatten().to_numpy().reshape(-1, _N_FEATURES),
        is_content.to_numpy(zero_copy_only=False),
        arrays.get_list_offsets(sample),
    )


def classify_lines(
    documents: DataFrame,
    model: ChainCrf,
    *,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    min_content_share: float = 0.5,
) -> DataFrame:
    """Classify the lines of each text, and add quality metrics and a ``kept`` flag.

    - ``n_words`` and ``word_chars``: counts of whitespace-separated words and their code points;
    - ``n_symbols``: number of ``#*$%&|<>`` characters;
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: number of words covered by 8-grams that repeat within the text;
    - ``base_failed``: whether the text has too few words or too many repeated words;
    - ``boilerplate_lines``: line numbers classified as boilerplate;
    - ``content_share``: fraction of ``word_chars`` in content lines;
    - ``kept``: whether the base rules pass and ``content_share`` is at least ``min_content_share``.

    Null or blank texts have zero counts and are not kept. Long texts are never truncated. Decoding
    ties resolve to content. Every row is processed independently and returned. Input columns are
    preserved unless overwritten by an output column of the same name.
    """
    schema = """
        n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
        boilerplate_lines array<long>, content_share double
    """
    classified = with_computed_fields(
        documents,
        [sanitise_text()],
        partial(_compute_line_metrics, model=model),
        schema,
    )
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < min_words) | is_repetitive
    is_kept = ~base_failed & (F.col("content_share") >= min_content_share)
    return classified.withColumns({"base_failed": base_failed, "kept": is_kept})


class _LineFeatures:
    """Counts and ``features`` for each non-blank line, with per-text offsets in ``bounds``."""

    def __init__(self, texts: pa.Array):
        words = Words(texts)
        byte_offsets = np.append(0, np.flatnonzero(words.data == ord("\n")) + 1)
        word_offsets = np.searchsorted(words.starts, byte_offsets)
        first_lines = np.searchsorted(byte_offsets, words.text_bounds)
        non_blank = np.flatnonzero(np.diff(word_offsets))
        self.bounds = np.searchsorted(non_blank, first_lines)
        self.rows = arrays.offsets_to_row_indices(self.bounds)
        self.numbers = non_blank - first_lines[self.rows]

        byte_counts = {
            name: counts[non_blank]
            for name, counts in words.byte_kinds(byte_offsets).items()
        }
        self.n_words = np.diff(word_offsets)[non_blank]
        self.word_chars = (
            np.diff(byte_offsets)[non_blank]
            - byte_counts["space"]
            - byte_counts["continuation"]
        )
        self.n_symbols = byte_counts["symbol"]
        self.n_repeat_words = arrays.sums(words.repeated(_REPEAT_WIDTH), word_offsets)[
            non_blank
        ]
        line_codes = (
            arrays.to_string_array(words.data, byte_offsets)
            .dictionary_encode()
            .indices.to_numpy()
        )
        self.is_copy = np.ones(len(non_blank), bool)
        self.is_copy[
            np.unique(self.rows << 32 | line_codes[non_blank], return_index=True)[1]
        ] = False

        positions = np.arange(len(non_blank))
        is_short = self.n_words < _PARAGRAPH_WORDS
        byte_classes = ("upper", "digit", "symbol", "stop", "other")
        self.features = np.column_stack(
            [
                np.ones(len(non_blank)),
                np.log(self.n_words / 30),
                np.log(self.word_chars / self.n_words / 5),
                *(
                    np.sqrt(byte_counts[name] / self.word_chars)
                    for name in byte_classes
                ),
                self.n_repeat_words / self.n_words,
                self.is_copy,
                is_short,
                _ENDS_SENTENCE[
                    words.data[words.ends[word_offsets[non_blank + 1] - 1] - 1]
                ],
                is_short & (positions == self.bounds[self.rows]),
                is_short & (positions == self.bounds[self.rows + 1] - 1),
                # A short line is a useful signal among paragraphs, but not if all lines are short.
                self._share_in_text(self.n_words * is_short, self.n_words),
                self._share_in_text(self.n_repeat_words, self.n_words),
                np.sqrt(self._share_in_text(self.n_symbols, self.word_chars)),
            ]
        )

    def _share_in_text(
        self, numerator: np.ndarray, denominator: np.ndarray
    ) -> np.ndarray:
        """Sum both counts per text and return the text-level ratio for each line."""
        numerator_sums, denominator_sums = (
            arrays.sums(x, self.bounds)[self.rows] for x in (numerator, denominator)
        )
        return numerator_sums / denominator_sums


def _extract_labelled_features(texts: pa.Array, boilerplate: pa.ListArray) -> Fields:
    lines = _LineFeatures(texts)
    row_indices = arrays.offsets_to_row_indices(arrays.get_list_offsets(boilerplate))
    boilerplate_keys = row_indices << 32 | boilerplate.flatten().to_numpy()
    is_content = ~np.isin(lines.rows << 32 | lines.numbers, boilerplate_keys)
    features = arrays.to_list_array(
        lines.features.ravel(), np.arange(len(is_content) + 1) * _N_FEATURES
    )
    labelled_lines = arrays.to_struct_array(features=features, content=is_content)
    return {"lines": arrays.to_list_array(labelled_lines, lines.bounds)}


def _compute_line_metrics(texts: pa.Array, model: ChainCrf) -> Fields:
    lines = _LineFeatures(texts)
    sum_per_text = partial(arrays.sums, bounds=lines.bounds)
    is_content = model.decode(lines.features, lines.bounds)
    word_chars = sum_per_text(lines.word_chars)
    boilerplate = arrays.to_list_array(
        lines.numbers[~is_content], arrays.lengths_to_offsets(sum_per_text(~is_content))
    )
    return {
        "n_words": sum_per_text(lines.n_words),
        "word_chars": word_chars,
        "n_symbols": sum_per_text(lines.n_symbols),
        "n_dup_lines": sum_per_text(lines.is_copy),
        "n_repeat_words": sum_per_text(lines.n_repeat_words),
        "boilerplate_lines": boilerplate,
        "content_share": sum_per_text(lines.word_chars * is_content)
        / np.maximum(word_chars, 1),
    }
