"""Reading the two companies' tables with fixed schemas.

A :class:`Tables` value maps a table name to a DataFrame that holds both companies' rows.
``tables.source(name)`` and ``tables.target(name)`` select one company; the filter on
``company`` reaches the Parquet scan, so each side reads only its own row groups when the
files are sorted or partitioned by company.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.sources.schemas import PARTS, SCHEMAS, SOURCE, TARGET, schema_of


class SchemaMismatch(ValueError):
    """A table file lacks a declared column or stores it with another type."""


class Tables:
    """Named DataFrames of both companies, with helpers to pick one company.

    A value may also be a function that reads the table; it is called on first use, so a
    job that needs three tables reads three schemas, not all of them.
    """

    def __init__(self, frames: Mapping[str, DataFrame | Callable[[], DataFrame]]):
        self._frames = dict(frames)

    def __getitem__(self, name: str) -> DataFrame:
        value = self._frames[name]
        if not isinstance(value, DataFrame):
            value = value()
            self._frames[name] = value
        return value

    def __contains__(self, name: str) -> bool:
        return name in self._frames

    def names(self) -> list[str]:
        return list(self._frames)

    def of(self, name: str, company: str) -> DataFrame:
        return self[name].filter(F.col("company") == F.lit(company))

    def source(self, name: str) -> DataFrame:
        return self.of(name, SOURCE)

    def target(self, name: str) -> DataFrame:
        if name == "error_ledger":
            return self[name]
        return self.of(name, TARGET)

    def replace(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(merged)


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Returns ``df`` with exactly the declared columns, or raises :class:`SchemaMismatch`."""
    declared = schema_of(name)
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in declared.fields])


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Reads one table and enforces its declared schema. A table that shares its file with
    others is the rows that carry its name."""
    rows = check_schema(spark.read.parquet(table_path(location, PARTS.get(name, name))), name)
    return rows.filter(F.col("table_name") == F.lit(name)) if name in PARTS else rows


def load_tables(
    spark: SparkSession, location: str, names: Iterable[str] | None = None
) -> Tables:
    """The named tables (by default those with a file of their own) at ``location``, each read and
    checked on first use."""
    wanted = list(names) if names is not None else list(SCHEMAS)
    return Tables({n: (lambda n=n: read_table(spark, location, n)) for n in wanted})
