"""Split text into size-bounded blocks for vectorised processing in Spark tasks.

Task memory scales with the block size or the longest text, whichever is larger.
"""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventlake.session import configure, materialise
from eventlake.shipping import ship_library
from eventlake.storage import unique_name

BLOCK_BYTES = 1 << 20
BATCH_BYTES = 6 << 20

Fields = Mapping[str, Any]


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and limit Arrow batches to a few blocks each."""
    ship_library(configure(spark))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def sanitise_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def iter_blocks(
    batch: pa.RecordBatch, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices of whole rows, sized by the byte length of the first column."""
    if len(batch):
        end_offsets = np.cumsum(pc.binary_length(batch.column(0)).to_numpy())
        split_points = np.flatnonzero(np.diff(end_offsets // block_bytes)) + 1
        for start, end in pairwise([0, *split_points, len(batch)]):
            yield batch.slice(start, end - start)


def with_computed_fields(
    df: DataFrame,
    inputs: list[Column],
    compute: Callable[..., Fields],
    schema_ddl: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``compute`` to each block of ``inputs``.

    ``compute`` returns its results keyed by column name. The first input must be the text column.
    Non-input columns stay in the JVM, and an existing column with an output's name is replaced.
    Requires no shuffle.
    """
    prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    output_fields = list(to_arrow_schema(schema))

    @F.arrow_udf(schema)
    def process_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in iter_blocks(
                pa.RecordBatch.from_struct_array(batch), block_bytes
            ):
                results = compute(*block.columns)
                columns = [
                    pa.array(results[field.name], field.type) for field in output_fields
                ]
                yield pa.StructArray.from_arrays(columns, fields=output_fields)

    result_col = f"result_{unique_name()}"
    input_struct = F.struct(
        *(column.alias(f"input_{n}") for n, column in enumerate(inputs))
    )
    computed_df = df.withColumn(result_col, process_blocks(input_struct))
    return computed_df.withColumns(
        {name: F.col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join on the shared ``keys`` columns using null-safe equality."""
    key_aliases = {key: f"{key}_{unique_name()}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def join_skewed_aggregate(
    df: DataFrame, aggregate_df: DataFrame, key: str
) -> DataFrame:
    """Join ``df`` to a per-key aggregate on a potentially skewed ``key``.

    The aggregate is materialised first. Computing it in the same stage as the join would prevent
    Spark from splitting a hot key across tasks.
    """
    return df.join(materialise(aggregate_df), key)
