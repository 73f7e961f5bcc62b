"""Corpus queries that run the operators on a data directory with production settings.

The directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``pages`` (page_id, url), each stored as ``NAME.parquet``. Every query processes
its full input table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.decontamination import find_contamination
from eventlake.llm.language_model import score_texts
from eventlake.llm.line_quality import (
    fit_line_model,
    classify_lines,
    generate_weak_line_labels,
)
from eventlake.llm.near_duplicates import cluster_near_duplicates
from eventlake.llm.piece_encoding import encode_texts
from eventlake.llm.quality_classifier import (
    Discriminant,
    fit_discriminant,
    score_quality,
)
from eventlake.llm.repeated_passages import remove_repeated_passages
from eventlake.llm.secret_scan import find_secrets
from eventlake.llm.token_counts import count_tokens
from eventlake.llm.url_filter import SiteRule, classify_urls
from eventlake.session import configure, spread

MIN_QUALITY_SCORE = 0.3
CONTEXT_TOKENS = 4096
SITE_RULES = (
    SiteRule("allow", "com", "/"),
    SiteRule("block", "example.com", "/en/"),
    SiteRule("allow", "www.example.com", "/en/"),
    SiteRule("block", "net", "/es/"),
    SiteRule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def _in_fold(n_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes (CRC32) to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents with a context-tree weighting model, holding out 1/7 from training."""
    return score_texts(_read_documents(spark, data_dir), training=~_in_fold(7, 2))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of near duplicates: five-word shingles, similarity 0.85 or more."""
    return cluster_near_duplicates(
        _read_documents(spark, data_dir), threshold=0.85
    ).drop("digest")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to the terms in its URL."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, SITE_RULES).select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "n_strict",
        "n_soft",
        F.array_join("terms", ",").alias("terms"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with known-format counts and digest."""

    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    known_spans = "filter(secrets, s -> s.kind != 'novel')"
    count_exprs = [
        f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}"
        for kind in ("assign", "access", "hex")
    ]
    return find_secrets(
        _read_documents(spark, data_dir), whole_assignments=True
    ).selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({format_spans_sql(known_spans)}, 256) AS base_sha256",
        f"{format_spans_sql('secrets')} AS spans",
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    spans = F.expr(
        "array_join(transform(removed, s -> concat_ws(':', s.start, s.end)), ',')"
    )
    return remove_repeated_passages(_read_documents(spark, data_dir)).withColumn(
        "removed", spans
    )


def with_token_digests(encoded: DataFrame) -> DataFrame:
    """Add ``n_tokens`` and SHA-256 digests of ``ids`` and the ``decoded`` text for auditing."""
    return encoded.withColumns(
        {
            "n_tokens": F.size("ids").cast("long"),
            "ids_sha256": F.sha2(
                F.array_join(F.col("ids").cast("array<string>"), ","), 256
            ),
            "decoded_sha256": F.sha2("decoded", 256),
        }
    )


def piece_round_trips(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning both digests and the byte span of its pieces."""
    encoded = encode_texts(
        _read_documents(spark, data_dir), model_path, round_trip=True
    )
    return with_token_digests(encoded).selectExpr(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "bigint(element_at(offsets, -1) - offsets[0]) AS n_aligned_bytes",
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each document as kept or rejected using the base rules and its content-line ratio."""
    documents = _read_documents(spark, data_dir)
    model = fit_line_model(
        generate_weak_line_labels(documents, read_table(spark, data_dir, "labels"))
    )
    return classify_lines(documents, model).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "content_share",
        F.size("boilerplate_lines").cast("long").alias("n_boilerplate_lines"),
    )


def fit_quality_model(documents: DataFrame, data_dir: str) -> Discriminant:
    """Fit the quality model on the ``labels`` table, holding out 1/5 of the document ids."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return fit_discriminant(documents.filter(~_in_fold(5, 0)), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality (regularised quadratic discriminant)."""
    documents = _read_documents(spark, data_dir)
    return score_quality(documents, fit_quality_model(documents, data_dir)).select(
        "doc_id",
        _in_fold(5, 0).alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag those over the 4,096-token context limit."""
    counts = count_tokens(_read_documents(spark, data_dir), model_path)
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, matching benchmark items and longest match."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "coalesce(longest_match.n_words, 0) AS longest_match_words",
        "longest_match.first_word AS longest_match_start",
    )
