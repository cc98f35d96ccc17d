"""Tables whose partitions are replaced as a whole, and all together.

New partition contents go to a fresh ``version=`` folder.  A small file that maps each partition to its
folder is then renamed into place; the newest such file is the table.  A job that stops before the rename
leaves the old table as it was, and a reader never sees half a change.  Old folders stay until the
operator's retention removes them.  A table takes one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from squall.session import file_system

POINTERS = "_current"


def new_version(root: str) -> str:
    """A fresh folder for partition contents; nothing in it is visible before ``publish``."""
    return f"{root.rstrip('/')}/version={uuid.uuid4().hex}"


def _newest_pointer(spark: SparkSession, root: str) -> tuple[int, dict[str, str]]:
    files, folder = file_system(spark, f"{root.rstrip('/')}/{POINTERS}")
    if not files.exists(folder):
        return 0, {}
    names = [f.getPath().getName() for f in files.listStatus(folder)]
    numbers = [int(n.removesuffix(".json")) for n in names if n.endswith(".json") and not n.startswith(".")]
    if not numbers:
        return 0, {}
    stream = files.open(spark._jvm.org.apache.hadoop.fs.Path(folder, f"{max(numbers):012d}.json"))
    try:
        return max(numbers), json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def partitions(spark: SparkSession, root: str) -> dict[str, str]:
    """The value of each published partition, as text, and its folder."""
    _, current = _newest_pointer(spark, root)
    return {unquote(name.split("=", 1)[1]): f"{root.rstrip('/')}/{folder}/{name}" for name, folder in current.items()}


def publish(spark: SparkSession, root: str, version: str, emptied: Iterable[str] = ()) -> None:
    """Put the partitions found in folder ``version`` in the place of those with the same values.

    The ``emptied`` ones, as ``column=value``, leave the table unless the folder has new contents for them.
    """
    files, folder = file_system(spark, version)
    written = [f.getPath().getName() for f in files.listStatus(folder) if f.isDirectory() and "=" in f.getPath().getName()]
    number, current = _newest_pointer(spark, root)
    for name in emptied:
        current.pop(name, None)
    current.update(dict.fromkeys(written, version.rsplit("/", 1)[1]))
    _, target = file_system(spark, f"{root.rstrip('/')}/{POINTERS}/{number + 1:012d}.json")
    draft = spark._jvm.org.apache.hadoop.fs.Path(target.getParent(), f".draft-{uuid.uuid4().hex}")
    out = files.create(draft, False)
    out.write(json.dumps(current).encode())
    out.close()
    if files.exists(target) or not files.rename(draft, target):
        raise RuntimeError(f"another writer changed {root}; its change stays and this one was not published")


def read(spark: SparkSession, root: str, folders: list[str], schema=None) -> DataFrame:
    """The rows of some partition folders of the table, with the partition column."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.option("basePath", root).parquet(*folders).drop("version")
