"""CSV exports and inferred-type CSV reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


#: Write texts as they are, with their outer white space.
AS_IS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def export_csv(df: DataFrame, path: str, n_files: int = 1) -> None:
    """Write ``df`` as CSV with a header line into a new folder; fail if it exists.

    ``n_files`` sets how many part files are written. One file (the default) sends
    every row through one task, which suits exports meant for other tools; raise it
    for large exports. ``repartition`` is used rather than ``coalesce`` so the
    upstream work keeps its parallelism and only the final write is narrowed.
    """
    df.repartition(n_files).write.mode("errorifexists").options(**AS_IS).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an export back as text; an empty field is empty text, not null."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.read.schema(schema).options(**AS_IS, nullValue="\0", emptyValue="").csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header line and inferred column types.

    Inference costs an extra pass and changes data: all-digit text becomes numbers and
    loses leading zeros, empty text becomes null and ISO dates become dates.
    """
    return spark.read.csv(path, header=True, inferSchema=True)
