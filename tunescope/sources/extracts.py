"""Typed loading of the delimited text extracts.

Every extract goes through the same four steps, expressed as one Spark plan:

1. **Header removal by value.** The header is the first line of the smallest file name
   (for telemetry, of each day's files); every line equal to it is dropped wherever it
   stands. The account extract has no header removal, so its header is a data row.
2. **Split and unquote** with :func:`tunescope.functions.split_fields`.
3. **Field-count guard.** Some extracts silently drop lines with too few fields.
4. **Typed parse** of the fields by position. A line that passes the guard but misses a
   field or holds a field that does not parse is *quarantined*: it yields no row and is
   reported with the first failing column.

:func:`classify_lines` returns one row per input line with its ``status``
(``header``, ``guarded``, ``quarantined`` or ``loaded``), so rows, quarantine and line
accounting all come from a single scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunescope import schemas
from tunescope.functions.fields import day_folder, folder_day, parse_field, split_fields
from tunescope.sources.tables import read_lines

HEADER = "header"
GUARDED = "guarded"
QUARANTINED = "quarantined"
LOADED = "loaded"


@dataclass(frozen=True)
class ExtractSpec:
    """How one extract is parsed."""

    table: str
    sep: str
    layout: tuple
    has_header: bool
    guard: int = 0
    header_per_day: bool = False

    @property
    def columns(self) -> list[str]:
        return [c for c, _ in self.layout]


ACCOUNTS = ExtractSpec("account_lines", "|", tuple(schemas.ACCOUNT_LAYOUT), has_header=False)
DEVICE_ACCOUNTS = ExtractSpec(
    "device_account_lines", "|", tuple(schemas.DEVICE_ACCOUNT_LAYOUT), has_header=True, guard=4
)
PROFILES = ExtractSpec(
    "profile_lines", ",", tuple(schemas.PROFILE_LAYOUT), has_header=True, guard=16
)
ATTRIBUTES = ExtractSpec("attribute_lines", ",", tuple(schemas.ATTRIBUTE_LAYOUT), has_header=True)
EXCLUSIONS = ExtractSpec("exclusion_lines", ",", tuple(schemas.EXCLUSION_LAYOUT), has_header=True)
TELEMETRY = ExtractSpec(
    "telemetry_lines", ",", tuple(schemas.TELEMETRY_LAYOUT), has_header=True, guard=13,
    header_per_day=True,
)

SPECS = {s.table: s for s in (ACCOUNTS, DEVICE_ACCOUNTS, PROFILES, ATTRIBUTES, EXCLUSIONS, TELEMETRY)}


def header_candidates(lines: DataFrame, by: list[str]) -> DataFrame:
    """First lines of every file, with the group key: the inputs of header choice."""
    return lines.where(F.col("line_no") == 1).select(*by, "file_name", "line")


def choose_headers(candidates: DataFrame, by: list[str]) -> DataFrame:
    """Per group, the first line of the smallest file name, as ``_header``."""
    return candidates.groupBy(*by).agg(F.min_by("line", "file_name").alias("_header"))


def mark_headers(lines: DataFrame, by: list[str] | None = None,
                 headers: DataFrame | None = None) -> DataFrame:
    """Add ``is_header``: the line equals the first line of the smallest file name.

    With ``by`` the header is chosen separately within each group (for example per
    day). Without it the header is a scalar subquery, evaluated once and inlined into
    the filter, so no join is planned. With groups, the subquery holds a map from group to
    header, so lines are not shuffled either; the headers may be given as ``headers``
    (columns ``by`` and ``_header``), for example when files arrive over several runs.
    """
    first_lines = lines.where(F.col("line_no") == 1)
    if not by:
        header = first_lines.agg(F.min_by("line", "file_name")).scalar()
        return lines.withColumn("is_header", F.coalesce(F.col("line") == header, F.lit(False)))
    if headers is None:
        headers = choose_headers(header_candidates(lines, by), by)
    key = F.struct(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in by])
    known = headers.where(F.col("_header").isNotNull()).agg(
        F.map_from_entries(F.collect_list(F.struct(key.alias("key"), "_header")))
    ).scalar()
    return lines.withColumn("is_header", F.coalesce(F.col("line") == F.try_element_at(known, key), F.lit(False)))


def split_lines(lines: DataFrame, sep: str) -> DataFrame:
    """Add ``fields`` and ``n_fields`` to a line table."""
    return lines.withColumn("fields", split_fields("line", sep)).withColumn(
        "n_fields", F.size("fields")
    )


def classify_lines(lines: DataFrame, spec: ExtractSpec, keep_line: bool = False,
                   headers: DataFrame | None = None) -> DataFrame:
    """One row per input line with its status, field count, first bad column and values.

    Output columns: ``file_name``, ``line_no`` (and ``day`` for per-day headers, and
    ``line`` when ``keep_line``), ``n_fields``, ``status``, ``bad_column``, then the
    typed layout columns (null unless the line is loaded).
    """
    keys = ["file_name", "line_no"]
    if spec.header_per_day:
        lines = lines.withColumn("day", folder_day("file_name"))
        keys.append("day")
    if spec.has_header:
        lines = mark_headers(lines, ["day"] if spec.header_per_day else None, headers)
    else:
        lines = lines.withColumn("is_header", F.lit(False))
    extra = ["line"] if keep_line else []
    # Generating one row from an array of one element keeps the filters that follow behind the split
    # and the parse; moved before them, they would do both again for every column they test.
    fields = F.explode(F.array(split_fields("line", spec.sep))).alias("fields")
    split = lines.select(*keys, *extra, "is_header", fields)

    # Each field is parsed once. One that is missing (the layout is longer than the line) or
    # does not parse is null, and the first such column is the bad one.
    parsed = [
        parse_field(F.get(F.col("fields"), F.lit(i)), kind).alias(name)
        for i, (name, kind) in enumerate(spec.layout)
    ]
    row = F.inline(F.array(F.struct(F.size("fields").alias("n_fields"), *parsed)))
    checked = split.select(*keys, *extra, "is_header", row).withColumn(
        "_first_bad", F.coalesce(*[F.when(F.col(f"`{c}`").isNull(), F.lit(c)) for c in spec.columns])
    )
    status = (
        F.when(F.col("is_header"), F.lit(HEADER))
        .when(F.col("n_fields") < F.lit(spec.guard), F.lit(GUARDED))
        .when(F.col("_first_bad").isNotNull(), F.lit(QUARANTINED))
        .otherwise(F.lit(LOADED))
    )
    bad = F.when(F.col("status") == F.lit(QUARANTINED), F.col("_first_bad")).alias("bad_column")
    return checked.withColumn("status", status).select(*keys, *extra, "n_fields", "status", bad, *spec.columns)


def loaded_rows(classified: DataFrame, spec: ExtractSpec, extra: tuple = ()) -> DataFrame:
    """The typed rows of the loaded lines, in layout order."""
    return classified.where(F.col("status") == LOADED).select(*extra, *spec.columns)


def quarantine_rows(classified: DataFrame, extract: str | None = None) -> DataFrame:
    """Quarantined lines: ``file_name``, ``line_no``, ``n_fields`` and ``bad_column``."""
    q = classified.where(F.col("status") == QUARANTINED)
    cols = ["file_name", "line_no", "n_fields", "bad_column"]
    if extract is not None:
        return q.select(F.lit(extract).alias("extract"), *cols)
    return q.select(*cols)


def extract_lines(spark: SparkSession, data_dir: str, spec: ExtractSpec, day=None) -> DataFrame:
    """The raw lines of an extract; for telemetry optionally only one arrival day."""
    lines = read_lines(spark, data_dir, spec.table)
    if day is not None:
        lines = lines.where(F.col("file_name").contains(day_folder(day)))
    return lines


def classify_extract(spark: SparkSession, data_dir: str, spec: ExtractSpec, day=None,
                     keep_line: bool = False) -> DataFrame:
    return classify_lines(extract_lines(spark, data_dir, spec, day), spec, keep_line)


def write_classified(classified: DataFrame, path: str) -> DataFrame:
    """Write classified lines as one table partitioned by ``status``, and read it back.

    The ``status=loaded`` partition is the typed table and ``status=quarantined`` the
    quarantine, so both come from one scan and one parse of the input. No lines at all
    read back as an empty table.
    """
    classified.write.mode("errorifexists").partitionBy("status").parquet(path)
    return classified.sparkSession.read.schema(classified.schema).parquet(path)


# Loaders returning the typed rows of each extract, lazily.

def load_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaded_rows(classify_extract(spark, data_dir, ACCOUNTS), ACCOUNTS)


def load_device_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaded_rows(classify_extract(spark, data_dir, DEVICE_ACCOUNTS), DEVICE_ACCOUNTS)


def load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaded_rows(classify_extract(spark, data_dir, PROFILES), PROFILES)


def load_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaded_rows(classify_extract(spark, data_dir, ATTRIBUTES), ATTRIBUTES)


def load_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaded_rows(classify_extract(spark, data_dir, EXCLUSIONS), EXCLUSIONS)


def load_telemetry(spark: SparkSession, data_dir: str, day=None, with_day: bool = False) -> DataFrame:
    """Typed telemetry rows of one arrival day, or of every day when ``day`` is None.

    With ``with_day`` the folder date is added as a last column ``day``.
    """
    classified = classify_extract(spark, data_dir, TELEMETRY, day)
    extra = ["day"] if with_day else []
    return classified.where(F.col("status") == LOADED).select(*TELEMETRY.columns, *extra)
