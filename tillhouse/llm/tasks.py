"""Helpers for running this package's NumPy code in Spark tasks, on blocks of bounded size."""

import io
import zipfile
from collections.abc import Callable
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillhouse.llm.frames import unique_column_name
from tillhouse.llm.texts import blocks
from tillhouse.sources.storage import create_intermediate_folder, write_file

BLOCK_BYTES = 1 << 20

_shipped_contexts = WeakSet()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the package to executors, once per SparkContext, so they do not need it installed."""
    context = spark.sparkContext
    with _ship_lock:
        if context in _shipped_contexts:
            return
        package_dir = Path(__file__).resolve().parents[1]
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.write(source, source.relative_to(package_dir.parent))
        path = f"{create_intermediate_folder(spark)}/{package_dir.name}_sources.zip"
        write_file(spark, path, zip_buffer.getvalue())
        context.addPyFile(path)
        _shipped_contexts.add(context)


def valid_utf8_text() -> Column:
    """Return `text` with invalid UTF-8 replaced by U+FFFD.

    Spark strings can contain arbitrary bytes that Python cannot decode.
    """
    return make_valid_utf8(col("text").cast("string")).alias("text")


def annotate_texts(
    documents: DataFrame,
    annotate: Callable[[pa.Array], dict],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in `schema`, which `annotate` returns as a dict for each block of texts.

    Only `text` is sent to Python, and there is no shuffle. Task memory usage scales with
    `block_bytes` or the longest text, whichever is larger.
    """
    ship_library(documents.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_schema)

    def annotate_block(texts: pa.Array) -> pa.Array:
        results = annotate(texts)
        columns = [pa.array(results[field.name], field.type) for field in arrow_type]
        return pa.StructArray.from_arrays(columns, fields=list(arrow_type))

    @arrow_udf(spark_schema)
    def annotate_udf(texts: pa.Array) -> pa.Array:
        chunks = [annotate_block(texts[block]) for block in blocks(texts, block_bytes)]
        return pa.concat_arrays(chunks or [pa.array([], arrow_type)])

    # Mark the UDF nondeterministic, or Spark would inline it into a later filter and run it twice.
    annotations = annotate_udf.asNondeterministic()(valid_utf8_text())
    temp_col = unique_column_name(documents, "annotations")
    new_columns = {name: col(temp_col)[name] for name in spark_schema.names}
    return (
        documents.withColumn(temp_col, annotations)
        .withColumns(new_columns)
        .drop(temp_col)
    )
