"""Files and a script that load curated rows into PostgreSQL in one transaction.

The rows are written by all tasks in the text format of PostgreSQL's COPY.  ``psql -f load.sql``, run in
that folder, fills a new table and puts it in the place of the old one, which stays if anything fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squall import schemas
from squall.session import file_system

SCRIPT = "load.sql"
NULL = r"\N"
# What COPY's text format writes for characters that would end a value or a row; the backslash comes first.
ESCAPES = [("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")]
COLUMN_TYPES = {T.DoubleType(): "double precision", T.IntegerType(): "integer", T.StringType(): "text",
                T.BooleanType(): "boolean", T.TimestampType(): "timestamp"}


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def _written(field: T.StructField) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, T.BooleanType):
        text = F.when(value, "t").when(~value, "f")
    elif isinstance(field.dataType, T.TimestampType):
        # Counted from the epoch, so that no session time zone takes part.
        seconds = (F.unix_micros(value).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
        none = F.lit(0)
        text = (F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
                + F.make_dt_interval(none, none, none, seconds)).cast("string")
    elif isinstance(field.dataType, T.StringType):
        text = _replace(value, "\0", "")  # PostgreSQL cannot store U+0000
        for plain, escaped in ESCAPES:
            text = _replace(text, plain, escaped)
    else:
        text = value.cast("string")
    return F.coalesce(text, F.lit(NULL))


def copy_lines(rows: DataFrame) -> DataFrame:
    """One COPY line per curated row."""
    return rows.select(F.concat_ws("\t", *[_written(f) for f in schemas.CURATED.fields]).alias("line"))


def parse_copy_lines(lines: DataFrame) -> DataFrame:
    """The lines with the curated values read back from them."""
    parts = F.split("line", "\t")

    def value(i, field):
        text = F.when(parts[i] != NULL, parts[i])
        if isinstance(field.dataType, T.TimestampType):
            text = F.concat(text, F.lit("+00:00"))
        elif isinstance(field.dataType, T.StringType):
            text = _replace(text, "\\\\", "\0")  # free to stand for a backslash, since no text holds it
            for plain, escaped in ESCAPES[1:]:
                text = _replace(text, escaped, plain)
            text = _replace(text, "\0", "\\")
        return text.cast(field.dataType).alias(field.name)
    return lines.select("line", *[value(i, f) for i, f in enumerate(schemas.CURATED.fields)])


def load_script(files: list[str], table: str) -> str:
    """The psql script that loads ``files`` and swaps the table, all in one transaction."""
    schema, name = table.split(".")
    columns = ",\n".join(f"  {f.name} {COLUMN_TYPES[f.dataType]}" for f in schemas.CURATED.fields)
    copies = "\n".join(f"\\copy {table}_new FROM '{f}' WITH (FORMAT text, ENCODING 'UTF8')" for f in files)
    return f"""\\set ON_ERROR_STOP on
BEGIN;
CREATE SCHEMA IF NOT EXISTS {schema};
DROP TABLE IF EXISTS {table}_new;
CREATE TABLE {table}_new (
{columns}
);
{copies}
DROP TABLE IF EXISTS {table};
ALTER TABLE {table}_new RENAME TO {name};
COMMIT;
"""


def write_load_files(rows: DataFrame, folder: str, table: str) -> None:
    """Write the rows as COPY files into the new ``folder``, and the script that loads them into ``table``."""
    spark = rows.sparkSession
    copy_lines(rows).write.option("lineSep", "\n").text(folder)
    files, where = file_system(spark, folder)
    parts = sorted(f.getPath().getName() for f in files.listStatus(where) if f.getPath().getName().startswith("part-"))
    out = files.create(spark._jvm.org.apache.hadoop.fs.Path(where, SCRIPT), False)
    out.write(load_script(parts, table).encode())
    out.close()


def read_load_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the load files, with its values read back."""
    lines = spark.read.option("lineSep", "\n").text(f"{folder}/part-*").withColumnRenamed("value", "line")
    return parse_copy_lines(lines)
