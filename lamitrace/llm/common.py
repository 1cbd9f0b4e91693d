"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lamitrace.session import new_work_path, shared_dir

# A word is a run of characters other than the six ASCII white-space characters.
# bytes.split() without arguments splits at the same six.
WORD = r"[^\x20\x09-\x0D]+"
ASCII_SPACES = " \t\n\x0b\x0c\r"


# Where stored() notes the folders it writes, while working_tables() is in use.
_noted: list[list[str]] = []


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of df, written once to the shared folder and read back.

    Later steps read the files, so lost executors cost a re-read and Spark knows
    the table's real size when it plans joins.
    """
    path = new_work_path(df.sparkSession, name)
    for paths in _noted:
        paths.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def working_tables() -> Iterator[list[str]]:
    """The folders that stored() writes meanwhile, for remove_tables() once nothing reads them any more."""
    paths: list[str] = []
    _noted.append(paths)
    try:
        yield paths
    finally:
        _noted.remove(paths)


def remove_tables(spark: SparkSession, paths: list[str]) -> None:
    """Remove folders that working_tables() has noted."""
    while paths:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(paths.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def checkpointed(df: DataFrame) -> DataFrame:
    """df with its lineage cut by a reliable checkpoint, for the rounds of a loop."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def map_texts(docs: DataFrame, text: str, keep: list[str], schema: str,
              of_texts: Callable[[list[str]], dict[str, list]]) -> DataFrame:
    """Columns computed from whole texts in Python, batch by batch, beside the kept columns.

    schema lists the kept columns first, then those that of_texts returns. A null
    text is handed over as an empty one. The text itself may be among the kept ones.
    """
    names = [f.name for f in StructType.fromDDL(schema)]
    types = {f.name: to_arrow_type(f.dataType) for f in StructType.fromDDL(schema)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Small slices: the Python strings and results of a few texts at a time.
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [t or "" for t in part.column(at_text).to_pylist()]
                made = of_texts(texts)
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in range(len(keep))] + [pa.array(made[n], types[n]) for n in names[len(keep):]],
                    names=names)

    at_text = keep.index(text) if text in keep else len(keep)
    source = docs.select(*[F.col(k) for k in keep], *([] if text in keep else [F.col(text)]))
    return source.mapInArrow(run, schema)


def labelled_ids(docs: DataFrame, labels: DataFrame, id_col: str, label_col: str, limit: int) -> DataFrame:
    """(_id, _label) of at most `limit` documents with a label of 0 or 1: those whose id hashes lowest.

    Only ids are compared, and only about `limit` of them are sorted, whatever the number of
    documents and partitions. The result is small enough to broadcast.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).alias("_label"))
    known = stored(known.join(docs.select(F.col(id_col).alias("_id")), "_id", "left_semi").withColumn("_rank", F.xxhash64("_id") / 2.0**64 + 0.5), "labelled-ids")
    # A hash spreads evenly, so half as many again are sure to hold the lowest ones.
    share = (1.5 * limit + 1000) / max(known.count(), 1)
    return known.where(F.col("_rank") <= share).orderBy("_rank", "_id").limit(limit).select("_id", "_label")
