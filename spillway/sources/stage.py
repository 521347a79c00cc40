"""Stage files: named locations of delimited files, read with a named file format.

A stage line splits on commas.  A field wholly enclosed in double quotes
loses them and keeps its commas (a doubled quote inside stands for one
quote); outside quotes a backslash makes the next character literal
(``30\\,34`` is ``30,34``); nothing is trimmed; an empty unquoted field is
NULL while a quoted empty field is the empty string.

Splitting is one native ``regexp_extract_all`` per line: a comma is appended
to the line and each match consumes one field and its comma, anchored at the
end of the previous match (``\\G``), so a line that does not split cleanly
yields fewer fields and fails the column-count check instead of shifting
values between columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.functions.text import utf8_bytes



@dataclass(frozen=True)
class FileFormat:
    """How stage files are written; compression follows from a file's extension (.gz)."""

    delimiter: str = ","
    skip_header: int = 1  # lines before the data
    enclosed_by: str | None = '"'
    escape_unenclosed: str | None = "\\"
    header: tuple[str, ...] | None = None  # fields that line 1 must name; files with other ones don't have this format


@dataclass(frozen=True)
class Stage:
    """A named location holding files of one format."""

    name: str
    location: str
    file_format: FileFormat = FileFormat()


def _literal(character: str) -> str:
    """The character as a regular expression, also inside a character class."""
    return f"\\x{{{ord(character):x}}}"


def split_fields(line: Column, file_format: FileFormat = FileFormat()) -> Column:
    """array<string> of the line's fields under the format's delimiter, quote and escape.

    One match takes a field and its delimiter: a quoted field, or characters of
    which an escape makes the next one literal.  Repetitions never give back
    what they took, so fields may have any length.
    """
    end = _literal(file_format.delimiter)
    quote, escape = (c and _literal(c) for c in (file_format.enclosed_by, file_format.escape_unenclosed))
    if not quote and not escape:
        return F.transform(F.split(line, end, -1), lambda f: F.nullif(f, F.lit("")))
    quoted = f"{quote}[^{quote}]*+(?:{quote}{quote}[^{quote}]*+)*+{quote}" if quote else None
    plain = f"[^{end}{escape}]*+(?:{escape}.[^{end}{escape}]*+)*+" if escape else f"[^{end}]*+"
    field = f"\\G({'|'.join(filter(None, (quoted, plain)))}){end}"
    raw = F.regexp_extract_all(F.concat(line, F.lit(file_format.delimiter)), F.lit(field), 1)
    return F.transform(raw, lambda f: _unquote(f, quoted, escape, file_format.enclosed_by))


def _unquote(f: Column, quoted_form: str | None, escape: str | None, quote: str | None) -> Column:
    value = F.when(f == "", F.lit(None).cast("string"))
    if quoted_form:
        inner = F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit(quote * 2), F.lit(quote))
        value = value.when(f.rlike(f"^{quoted_form}$"), inner)
    return value.otherwise(F.regexp_replace(f, F.lit(f"{escape}(.)"), F.lit("$1")) if escape else f)


def data_lines(lines: DataFrame, file_key: list[str], file_format: FileFormat) -> DataFrame:
    """The data of numbered ``lines(line_no, line)``: what follows the header, in files that name the format's fields.

    Files are told apart by ``file_key``.  The side that names the matching files has one row a file.
    """
    data = lines.filter(F.col("line_no") > file_format.skip_header)
    if file_format.header is None:
        return data
    fitting = lines.filter((F.col("line_no") == 1) & (F.col("line") == file_format.delimiter.join(file_format.header)))
    return data.join(fitting.select(*file_key).distinct(), file_key, "left_semi")


def read_stage_lines(spark: SparkSession, stage: Stage) -> DataFrame:
    """Lines of every file in the stage: ``file_path, file_arrived_at, line_no, line``.

    Files are read with Spark's splittable line reader and numbered per file
    (see :func:`spillway.sources.files.numbered_lines`); gzip files are
    decompressed by extension.  The arrival time is the file's modification
    time.
    """
    from spillway.sources.files import numbered_lines

    lines = numbered_lines(spark, stage.location)
    return lines.select("file_path", F.col("modified").cast("timestamp_ntz").alias("file_arrived_at"),
                        "line_no", F.col("raw").cast("string").alias("line"))


def stage_list(lines: DataFrame) -> DataFrame:
    """One row per stage file: line count, uncompressed text size, arrival time, compression."""
    return (lines.groupBy("file_path")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum(utf8_bytes(F.col("line")) + 1).cast("bigint").alias("text_bytes"),
                 F.max("file_arrived_at").alias("last_modified"))
            .withColumn("compressed", F.col("file_path").endswith(".gz")))


def stage_line_stream(spark: SparkSession, stage: Stage, max_files_per_trigger: int | None = None) -> DataFrame:
    """New stage files as a stream of their numbered lines (``file_path, file_arrived_at, line_no, line``).

    Each new file is read whole within its micro-batch (gzip by extension is
    decompressed), so a batch always holds complete files, which the standing
    load relies on; the query's checkpoint records the files already read.
    Stage files are expected to be of a size one task reads comfortably, as
    bulk loaders advise.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.text(stage.location, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("file_arrived_at"),
        F.posexplode(F.split(F.regexp_replace("value", r"\n$", ""), r"\r?\n")).alias("i", "line"))
    return files.select("file_path", "file_arrived_at", (F.col("i") + 1).cast("int").alias("line_no"), "line")
