"""Helpers for running this package's NumPy and Arrow code on size-bounded slices in Spark tasks."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from squadledger.runtime.filesystem import FileSystem
from squadledger.runtime.scratch import get_checkpoint_dir

SLICE_BYTES = 4 * 1024 * 1024

_LIBRARY_DIR = Path(__file__).parents[1]
_shipped_to: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors, unless it was already submitted as an archive."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_to or not _LIBRARY_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in sorted(_LIBRARY_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_LIBRARY_DIR.parent).as_posix(), source.read_bytes()
            )
    path = f"{get_checkpoint_dir(spark).rstrip('/')}/{_LIBRARY_DIR.name}-{uuid.uuid4().hex}.zip"
    FileSystem(spark, path).write_bytes(path, zip_buffer.getvalue())
    sc.addPyFile(path)
    _shipped_to.add(sc.applicationId)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``slice_bytes`` each, without splitting any text.

    Nulls are replaced with empty strings.
    """
    texts = texts.fill_null("")
    slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // slice_bytes
    boundaries = np.flatnonzero(np.diff(slice_ids)) + 1
    for start, end in pairwise([0, *boundaries, len(texts)]):
        yield texts[start:end]


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Build an Arrow UDF from ``func``, which maps a slice of texts to one value per text."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch) for batch in iter_text_slices(texts, slice_bytes)]
        )

    ship_library(spark)
    udf = F.arrow_udf(apply_to_slices, return_type)
    return lambda text: udf(text.cast("string"))
