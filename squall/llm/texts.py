"""Run a Python function over whole texts inside Spark's tasks, and stage tables between jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from squall.plans.workspace import job_folder


def map_texts(rows: DataFrame, text: str, kept: list[str], result: str,
              prepare: Callable[[], Callable], together: bool = False) -> DataFrame:
    """One output row per input row: the ``kept`` columns as they are, then the columns of ``result``.

    ``result`` is a DDL string.  ``prepare`` runs once per task, so that automata and caches are built
    once; what it returns gets one whole text at a time (None for null) and gives the result's values.  With
    ``together`` it gets an iterator of texts instead, and gives one of results.
    An array column in place of the texts comes as Arrow arrays.  Only ``kept`` and ``text`` are read.  A text
    inside a kept column (``doc.text``) is not sent twice.  A kept column must not bear the name of a result column.
    """
    fields = StructType.fromDDL(result).fields
    types = [to_arrow_type(f.dataType) for f in fields]
    column, *inner = text.split(".")
    if column in kept:
        source, place = rows.select(*kept), kept.index(column)
    else:
        source = rows.select(*kept, rows[text].alias(max(kept, key=len, default="") + "_text"))  # a name of its own
        place, inner = len(kept), []
    schema = StructType([*source.schema.fields[:len(kept)], *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = prepare()
        for batch in (large.slice(at, 1000) for large in batches for at in range(0, large.num_rows, 1000)):
            texts = batch.column(place)
            for name in inner:
                texts = pc.struct_field(texts, name)
            values = (value.values if isinstance(value, pa.ListScalar) else value.as_py() for value in texts)
            made = apply(values) if together else map(apply, values)
            arrays = [pa.array(values, kind) for values, kind in zip(zip(*made), types)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], *arrays], names=schema.names)

    return source.mapInArrow(run, schema)


class Scratch:
    """Tables that one run of a job writes for itself in the cluster's shared folder.

    Reading them back cuts the lineage: a lost executor costs a reread, not a recomputation.
    ``drop`` removes a table that the run has written and no longer reads.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.root, self.made = spark, job_folder(spark, job), {}

    def save(self, rows: DataFrame, name: str, **options) -> DataFrame:
        path = f"{self.root}/{name}-{len(self.made)}"
        rows.write.options(**options).parquet(path)
        table = self.spark.read.schema(rows.schema).parquet(path)
        self.made[id(table)] = (table, path)
        return table

    def drop(self, table: DataFrame) -> None:
        _, path = self.made[id(table)]
        jvm = self.spark._jvm
        where = jvm.org.apache.hadoop.fs.Path(path)
        where.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(where, True)
