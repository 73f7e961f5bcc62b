"""Turn raw documents into training tokens: filter, deduplicate, decontaminate, redact and encode.

Each stage takes the session, the previous stage's output, and the data directory. All but the last
preserve the input columns, whatever their names. Null text is treated as empty but stays null in
the output, text is never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm import queries
from eventlake.llm.decontamination import drop_contaminated
from eventlake.llm.near_duplicates import drop_near_duplicates
from eventlake.llm.piece_encoding import encode_texts
from eventlake.llm.quality_classifier import drop_low_quality
from eventlake.llm.secret_scan import redact_secrets
from eventlake.session import configure, spread
from eventlake.storage import Workspace, unique_name


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scoring at or above the quality threshold, or all if there are no labels.

    Each row is scored on its text alone, even if its id is null or duplicated.
    """
    docs = spread(docs)
    model = queries.fit_quality_model(docs, sf_dir)
    return drop_low_quality(docs, model, queries.MIN_QUALITY_SCORE)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the least id of each class of near duplicates at 0.8, and one of any repeated rows.

    A null id stays only if its class has no other. Wordless texts are nobody's duplicates.
    """
    configure(spark)
    return drop_near_duplicates(spread(docs))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows where at least 5% of the text overlaps the benchmark, regardless of id."""
    return drop_contaminated(
        spread(docs), queries.read_table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder, keeping all rows and updating ``n_chars`` if present."""
    if "n_chars" not in docs.columns:
        return redact_secrets(spread(docs))
    length = F.length("text")
    original_length_col = f"length_{unique_name()}"
    redacted_df = redact_secrets(spread(docs).withColumn(original_length_col, length))
    n_chars = F.when(length != F.col(original_length_col), length).otherwise(
        F.col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars).drop(original_length_col)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``ids``, ``offsets``, ``n_tokens`` and digest columns, overwriting any that exist."""
    return queries.with_token_digests(encode_texts(spread(docs), round_trip=True)).drop(
        "decoded"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_text),
    ("secret_scan", redact),
    ("sentencepiece", tokenise),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to the shared workspace."""
    workspace = Workspace.shared(spark)
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = workspace / name
        stage(spark, docs, sf_dir).write.parquet(stage_dir.uri)
        if previous_dir:
            workspace.remove(previous_dir)
        docs = spark.read.parquet(stage_dir.uri)
        previous_dir = stage_dir
    return docs
