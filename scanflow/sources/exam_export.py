"""Parse raw exam export files, held one physical line per row, into typed exams.

A file is the lines sharing ``file_name`` in ``line_no`` order. A leading
byte-order mark and a trailing carriage return are ignored and empty lines
skipped. A file whose first line is not the expected header is rejected
whole; every other line is split on commas, ``NULL`` or an empty field is
null, and a line is bad when it has other than seven fields, an id that is
not a base-ten integer of its type, or a timestamp not in
``yyyy-MM-dd HH:mm:ss``. Everything is built from SQL functions, so lines
are parsed inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The header line every export file starts with.
EXPORT_HEADER = "EXAM_ID,ORDER_ID,PROC_ID,DEPARTMENT_ID,EXAM_START_DTTM,EXAM_END_DTTM,EXAM_STATUS"
NULL_TOKEN = "NULL"
WRONG_HEADER = "wrong header"
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
INTEGER_PATTERN = r"^-?\d+$"
EXAM_COLUMNS = ("exam_id", "order_id", "proc_id", "department_id", "exam_start_dttm",
                "exam_end_dttm", "exam_status")


@dataclass
class ParsedExport:
    """Result of parsing: typed exam rows, bad lines and rejected files."""

    exams: DataFrame
    bad_lines: DataFrame
    rejected_files: DataFrame


def _field(parts: Column, i: int) -> Column:
    value = F.get(parts, i)
    return F.when((value == NULL_TOKEN) | (value == ""), F.lit(None)).otherwise(value)


def _as_int(text: Column, dtype: str) -> tuple[Column, Column]:
    typed = F.when(text.rlike(INTEGER_PATTERN), text.try_cast(dtype))
    bad = text.isNotNull() & typed.isNull()
    return typed, bad


def _as_timestamp(text: Column) -> tuple[Column, Column]:
    shaped = text.rlike(TIMESTAMP_PATTERN) & F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    typed = F.when(shaped, F.to_timestamp_ntz(text, F.lit("yyyy-MM-dd HH:mm:ss")))
    bad = text.isNotNull() & ~shaped
    return typed, bad


def tag_exam_lines(lines: DataFrame) -> DataFrame:
    """Every line after its file's header, typed, with the ``reason`` why it is bad or null.

    Files with a wrong header keep all their lines, with reason ``wrong header``. Each file's header is found by an
    aggregate and joined to the file's lines, so that several tasks can share the lines of a long file.
    """
    clean = F.regexp_replace(F.regexp_replace(F.col("line"), "^\ufeff", ""), "\r$", "")
    filled = lines.withColumn("text", clean).where(F.col("text") != "")
    headers = (filled.groupBy("file_name").agg(F.min(F.struct("line_no", "text")).alias("_first"))
               .select("file_name", F.col("_first.line_no").alias("_header_no"), F.col("_first.text").alias("header")))
    with_header = filled.join(headers, "file_name")
    good_file = F.col("header") == EXPORT_HEADER
    parts = F.split(F.col("text"), ",", -1)
    exam_id, bad_exam = _as_int(_field(parts, 0), "bigint")
    order_id, bad_order = _as_int(_field(parts, 1), "bigint")
    proc_id, bad_proc = _as_int(_field(parts, 2), "int")
    dept_id, bad_dept = _as_int(_field(parts, 3), "int")
    start, bad_start = _as_timestamp(_field(parts, 4))
    end, bad_end = _as_timestamp(_field(parts, 5))
    reason = (F.when(~good_file, F.lit(WRONG_HEADER))
              .when(F.size(parts) != 7, F.lit("field count"))
              .when(bad_exam | bad_order | bad_proc | bad_dept, F.lit("bad integer"))
              .when(bad_start | bad_end, F.lit("bad timestamp")))
    return with_header.where(~good_file | (F.col("line_no") > F.col("_header_no"))).select(
        "file_name", "line_no", "header", "text", reason.alias("reason"),
        exam_id.alias("exam_id"), order_id.alias("order_id"), proc_id.alias("proc_id"),
        dept_id.alias("department_id"), start.alias("exam_start_dttm"),
        end.alias("exam_end_dttm"), _field(parts, 6).alias("exam_status"))


def split_lines(tagged: DataFrame) -> ParsedExport:
    """Typed exams, bad lines and rejected files among tagged lines."""
    wrong_header = F.col("reason") == WRONG_HEADER
    exams = tagged.where(F.col("reason").isNull()).select("file_name", "line_no", *EXAM_COLUMNS)
    bad = tagged.where(F.col("reason").isNotNull() & ~wrong_header).select(
        "file_name", "line_no", F.col("text").alias("line"), "reason")
    rejected = (tagged.where(wrong_header).groupBy("file_name")
                .agg(F.first("header").alias("header"), F.count(F.lit(1)).alias("lines"))
                .withColumn("reason", F.lit(WRONG_HEADER)))
    return ParsedExport(exams, bad, rejected)


def parse_exam_lines(lines: DataFrame) -> ParsedExport:
    """Split export lines into typed exams, quarantined bad lines and rejected files."""
    return split_lines(tag_exam_lines(lines))
