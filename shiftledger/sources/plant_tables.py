"""Input tables, loaded lazily and validated against their declared schemas."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from shiftledger.functions.shifts import DEFAULT_BREAKS, Break, build_break_calendar
from shiftledger.sources.schemas import SCHEMAS, check_schema
from shiftledger.sources.selection import Selection


def parquet_path(input_dir: str, table: str) -> str:
    """Return the path of a table's Parquet file or directory within an input directory."""
    return f"{str(input_dir).rstrip('/')}/{table}.parquet"


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    if spark.conf.get("spark.sql.parquet.inferTimestampNTZ.enabled").lower() == "true":
        return df

    # Without NTZ inference, Spark reads all timestamps as zone-aware, so pass an explicit schema.
    fields = [
        (
            StructField(field.name, TimestampNTZType())
            if field.dataType == TimestampType()
            else field
        )
        for field in df.schema
    ]
    return spark.read.schema(StructType(fields)).parquet(path)


def _table_property(name: str) -> property:
    return property(lambda self: self.table(name), doc=f"The {name} table.")


class PlantTables:
    """Lazy access to the input tables, so that a job loads only those it needs."""

    line_hours = _table_property("line_hours")
    job_runs = _table_property("job_runs")
    job_plan = _table_property("job_plan")
    print_log = _table_property("print_log")
    time_log = _table_property("time_log")
    job_run_changes = _table_property("job_run_changes")
    repair_requests = _table_property("repair_requests")
    report_runs = _table_property("report_runs")
    plants = _table_property("plants")
    plant_lines = _table_property("plant_lines")
    shift_calendar = _table_property("shift_calendar")
    crew_rota = _table_property("crew_rota")
    report_requests = _table_property("report_requests")
    plant_zones = _table_property("plant_zones")
    clock_readings = _table_property("clock_readings")

    def __init__(
        self, reader: Callable[[str], DataFrame], breaks: Sequence[Break] | None = None
    ):
        """``reader`` loads a table by name. ``breaks`` overrides the default break calendar."""
        self._read = reader
        self.own_breaks = None if breaks is None else build_break_calendar(breaks)
        self._opened: dict[str, DataFrame] = {}

    @property
    def breaks(self) -> tuple[Break, ...]:
        """The daily break calendar used by queries over these tables."""
        return DEFAULT_BREAKS if self.own_breaks is None else self.own_breaks

    @classmethod
    def from_parquet(cls, spark: SparkSession, input_dir: str) -> "PlantTables":
        """Read tables stored as ``<input_dir>/<table>.parquet``."""
        return cls(lambda name: _read_parquet(spark, parquet_path(input_dir, name)))

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, database: str | None = None
    ) -> "PlantTables":
        """Read tables or views from the session catalog."""
        return cls(lambda name: spark.table(f"{database}.{name}" if database else name))

    @classmethod
    def from_jdbc(
        cls,
        spark: SparkSession,
        connection_options: Mapping[str, str],
        table_options: Mapping[str, Mapping[str, str]] | None = None,
    ) -> "PlantTables":
        """Read tables from the plant database over JDBC.

        Both mappings hold Spark JDBC options. Use ``table_options`` to override ``dbtable`` and to
        set a ``partitionColumn`` for each large table; without one, a single task reads it.
        """

        def read_table(name: str) -> DataFrame:
            options = {
                "dbtable": name,
                "preferTimestampNTZ": "true",
                **connection_options,
            }
            options.update((table_options or {}).get(name, {}))
            return spark.read.format("jdbc").options(**options).load()

        return cls(read_table)

    def table(self, name: str, optional_columns: Sequence[str] = ()) -> DataFrame:
        """Select a table's declared columns, plus any ``optional_columns`` that are present.

        Raises ``SchemaError`` if a declared column is missing or has the wrong type.
        """
        df = self._checked(name)
        return df.selectExpr(
            *SCHEMAS[name],
            *(column for column in optional_columns if column in df.columns),
        )

    def narrowed(self, *selections: Selection) -> "PlantTables":
        """Return the tables filtered to the rows required by any of the selections."""

        def filter_table(name: str, df: DataFrame) -> DataFrame:
            predicates = [selection.needs(name, df.columns) for selection in selections]
            return df.filter(reduce(or_, predicates, F.lit(False)))

        return self.transformed(filter_table)

    def transformed(
        self, transform: Callable[[str, DataFrame], DataFrame]
    ) -> "PlantTables":
        """Return the tables with ``transform(name, df)`` applied to each on first access."""
        return PlantTables(
            lambda name: transform(name, self._checked(name)), self.own_breaks
        )

    def replaced(self, **overrides: DataFrame) -> "PlantTables":
        """Return the tables with the named ones replaced by the given DataFrames."""
        return PlantTables(
            lambda name: overrides[name] if name in overrides else self._checked(name),
            self.own_breaks,
        )

    def with_breaks(self, breaks: Sequence[Break] | None) -> "PlantTables":
        """Return the same tables with a different break calendar."""
        return PlantTables(self._checked, breaks)

    def _checked(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = check_schema(self._read(name), name)
        return self._opened[name]


Source = str | PlantTables
"""A query's input: a directory of Parquet tables, or a ``PlantTables`` instance."""


def open_tables(spark: SparkSession, source: Source) -> PlantTables:
    """Resolve a source to a ``PlantTables`` instance."""
    return (
        source
        if isinstance(source, PlantTables)
        else PlantTables.from_parquet(spark, source)
    )
