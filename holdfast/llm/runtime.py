"""Run batch functions on executors, which need only this package's dependencies installed."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import holdfast
from holdfast.llm.ragged import iter_chunk_slices
from holdfast.llm.texts import KEY_BITS, Texts
from holdfast.session import set_defaults
from holdfast.sources import files
from holdfast.sources.scratch import create_scratch_dir

# A task's working memory is tens of times the chunk size or its longest text, whichever is larger.
CHUNK_BYTES = 2**18
_MAX_CHUNK_ROWS = 2 ** (63 - KEY_BITS)
_ARROW_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

_initialised_contexts: WeakSet[SparkContext] = WeakSet()


def _store(spark: SparkSession, name: str, content: bytes) -> str:
    path = f"{create_scratch_dir(spark, 'files')}/{name}"
    files.write_bytes(spark, path, content)
    return path


def prepare(spark: SparkSession) -> None:
    """Limit the Arrow batch size and ship this package's source to current and future executors."""
    set_defaults(spark, _ARROW_DEFAULTS)
    package_dir = Path(holdfast.__file__).parent
    if spark.sparkContext in _initialised_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    name = f"holdfast-{uuid.uuid4().hex}.zip"
    spark.sparkContext.addPyFile(_store(spark, name, buffer.getvalue()))
    _initialised_contexts.add(spark.sparkContext)


def distribute_file(spark: SparkSession, prefix: str, content: bytes) -> str:
    """Distribute a file to all executors via shared storage and return its `SparkFiles` name."""
    name = f"{prefix}-{uuid.uuid4().hex}"
    spark.sparkContext.addFile(_store(spark, name, content))
    return name


def sanitise_text(text: Column | str) -> Column:
    """Convert nulls to empty strings and replace invalid UTF-8 sequences."""
    column = F.col(text) if isinstance(text, str) else text
    return F.make_valid_utf8(F.coalesce(column.cast("string"), F.lit("")))


def iter_text_chunks(
    columns: list[pa.Array], portion_bytes: int
) -> Iterator[list[Texts]]:
    """Yield the text columns in chunks of about `portion_bytes`, without splitting rows."""
    row_sizes = sum(pc.binary_length(column).to_numpy() for column in columns)
    for rows in iter_chunk_slices(
        row_sizes + portion_bytes // _MAX_CHUNK_ROWS + 1, portion_bytes
    ):
        yield [Texts(column[rows]) for column in columns]


def map_text_batches(
    spark: SparkSession,
    batch_fn: Callable[..., pa.Array],
    return_type: str,
    *text_cols: Column | str,
    portion_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `batch_fn` as an Arrow UDF to one `Texts` batch per text column, without a shuffle."""
    prepare(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_text_chunks(batch.flatten(), portion_bytes):
                yield batch_fn(*chunk)

    inputs = [
        sanitise_text(text).alias(f"text{index}")
        for index, text in enumerate(text_cols)
    ]
    return F.arrow_udf(process_batches, return_type)(F.struct(*inputs))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing any with the same name."""
    temp_col = unique_column_name(df, "fields")
    nested_df = df.withColumn(temp_col, struct)
    fields = {
        field: F.col(temp_col)[field]
        for field in nested_df.schema[temp_col].dataType.names
    }
    return nested_df.withColumns(fields).drop(temp_col)
