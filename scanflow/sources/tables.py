"""Typed schemas of the imaging tables and a lazy bundle that reads them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LONG, _INT, _STR = T.LongType(), T.IntegerType(), T.StringType()
_NTZ, _DATE = T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "patient": _schema(("pat_id", _LONG), ("pat_mrn_id", _STR), ("pat_name", _STR),
                       ("dob", _DATE), ("sex", _STR)),
    "department": _schema(("department_id", _INT), ("department_name", _STR)),
    "imaging_procedure": _schema(("proc_id", _INT), ("proc_name", _STR), ("modality", _STR),
                                 ("contrast_flag", _STR)),
    "imaging_order": _schema(("order_id", _LONG), ("pat_id", _LONG), ("proc_id", _INT),
                             ("order_time", _NTZ), ("priority_", _STR)),
    "imaging_exam": _schema(("exam_id", _LONG), ("order_id", _LONG), ("proc_id", _INT),
                            ("department_id", _INT), ("exam_start_dttm", _NTZ),
                            ("exam_end_dttm", _NTZ), ("exam_status", _STR)),
    "exam_update": _schema(("update_id", _LONG), ("exam_id", _LONG), ("exam_status", _STR),
                           ("exam_start_dttm", _NTZ), ("exam_end_dttm", _NTZ),
                           ("event_time", _NTZ), ("received_time", _NTZ),
                           ("source_system", _STR)),
    "exam_csv_lines": _schema(("file_name", _STR), ("line_no", _INT), ("line", _STR)),
}

# The five tables of the declared imaging model, parents first.
IMAGING_TABLES = ("patient", "department", "imaging_procedure", "imaging_order", "imaging_exam")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table stored as ``{root}/{name}.parquet`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


class ImagingTables:
    """The imaging tables of one dataset, read lazily on first use.

    Attributes hold the tables exactly as stored (repeated rows included);
    the ``distinct_*`` helpers give their distinct rows, which is how most
    reports take them.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: dict[str, DataFrame] | None = None, unreadable: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames = dict(frames or {})
        #: Rows that could not be read as their table's types, in the form of a load's quarantine.
        self.unreadable = dict(unreadable or {})

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name} was not given")
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def with_table(self, name: str, df: DataFrame) -> "ImagingTables":
        """A copy of the bundle with one table replaced."""
        frames = dict(self._frames)
        frames[name] = df
        return ImagingTables(self.spark, self.root, frames, self.unreadable)

    @cached_property
    def patient(self) -> DataFrame:
        return self.table("patient")

    @cached_property
    def department(self) -> DataFrame:
        return self.table("department")

    @cached_property
    def procedure(self) -> DataFrame:
        return self.table("imaging_procedure")

    @cached_property
    def order(self) -> DataFrame:
        return self.table("imaging_order")

    @cached_property
    def exam(self) -> DataFrame:
        return self.table("imaging_exam")

    @cached_property
    def exam_update(self) -> DataFrame:
        return self.table("exam_update")

    @cached_property
    def exam_csv_lines(self) -> DataFrame:
        return self.table("exam_csv_lines")


def read_tables(spark: SparkSession, root: str) -> ImagingTables:
    """Bundle of the imaging tables stored under ``root``."""
    return ImagingTables(spark, root)


def tables_in_namespace(spark: SparkSession, namespace: str) -> ImagingTables:
    """Bundle of the five imaging tables declared in a catalog namespace, as a load leaves them."""
    return ImagingTables(spark, frames={name: spark.table(f"`{namespace}`.`{name}`") for name in IMAGING_TABLES})


def read_csv_tables(spark: SparkSession, root: str) -> ImagingTables:
    """Bundle of the five imaging tables delivered as comma-separated files at ``{root}/{table}.csv``.

    Columns are found by the names in the header line, in any order and case; further ones are left out. A table that
    lacks a column is refused, and so is one whose files have different headers. Empty fields and the word ``NULL``
    are null. A row with a value that doesn't read as its column's type goes to the bundle's ``unreadable`` rows.
    Quoted text may hold commas, quotes and line breaks, so Spark reads each file in one task: deliver a large
    table as a folder of many files.
    """
    frames, unreadable = {}, {}
    for name in IMAGING_TABLES:
        schema, path = SCHEMAS[name], f"{root.rstrip('/')}/{name}.csv"
        reader = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
                  .option("enforceSchema", False))
        header = reader.csv(path).columns
        given = {column.strip().lstrip("\ufeff").lower(): column for column in header}
        missing = [column for column in schema.names if column not in given]
        if missing or len(given) < len(header):
            raise ValueError(f"{path}: the header {header} lacks {missing}" if missing else f"{path}: {header} repeats a column")
        rows = reader.schema(T.StructType([T.StructField(column, _STR) for column in header])).csv(path)
        text = lambda column: F.col(f"`{given[column]}`")
        rows = rows.select(*[F.when(~text(f.name).isin("", "NULL"), text(f.name)).alias(f.name) for f in schema])
        broken = [F.when(F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull(), F.lit(f.name)) for f in schema]
        rows = rows.withColumn("_unreadable", F.coalesce(*broken))
        frames[name] = rows.where("_unreadable is null").select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema])
        unreadable[name] = rows.where("_unreadable is not null").select(
            F.lit(name).alias("table_name"), F.concat(F.lit("unreadable "), "_unreadable").alias("rule"),
            F.col(schema.names[0]).try_cast("bigint").alias("key_value"), F.to_json(F.struct(*schema.names)).alias("row"))
    return ImagingTables(spark, frames=frames, unreadable=unreadable)
