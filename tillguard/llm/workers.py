"""Running this package's functions on Arrow batches inside Spark tasks."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

import tillguard
from tillguard.llm.words import CHUNK_SIZE, chunk_slices
from tillguard.sources.scratch import create_scratch_folder

Batches = Iterator[pa.RecordBatch]

# Ten thousand long documents make a huge batch, and both the JVM and Python keep the memory that it took.
BATCH_BYTES = 4 * 2**20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``function`` to the batches of each task. It is given no empty batch."""
    _configure_session(rows.sparkSession)

    def run(batches: Batches) -> Batches:
        yield from function(batch for batch in batches if batch.num_rows)
        pa.default_memory_pool().release_unused()

    run.__name__ = function.__name__
    return rows.mapInArrow(run, schema)


def apply_text_udf(
    spark: SparkSession,
    function: Callable[[pa.Array], pa.Array],
    kind: str,
    portion: int = CHUNK_SIZE,
) -> Column:
    """The value of ``function``, which maps some whole texts to as many results, for the column ``text``.

    The function is broadcast, so it may be a method of a model whose size is bounded.
    """
    _configure_session(spark)
    shared = spark.sparkContext.broadcast(function)

    def run(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [shared.value(texts[part]) for part in chunk_slices(texts, portion)]
        )

    run.__name__ = function.__name__
    # Marked so that the optimizer does not copy the call into filters and run it twice.
    return arrow_udf(run, kind).asNondeterministic()(col("text").cast("string"))


def _configure_session(spark: SparkSession) -> None:
    """Ship the library, and bound the size of Arrow batches unless the session has done so itself."""
    _ship_library(spark.sparkContext)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


@cache
def _ship_library(context: SparkContext) -> None:
    """Make the library importable on executors where it is not installed."""
    package = Path(tillguard.__file__).parent
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for source in package.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(package.parent)), source.read_bytes()
            )
    folder = create_scratch_folder(SparkSession.active())
    context.addPyFile(
        folder.write_file(f"tillguard-{uuid.uuid4().hex}.zip", content.getvalue())
    )
