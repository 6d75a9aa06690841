"""CSV sources and the CSV sink.

``csv_header_scan`` and ``csv_positional_scan`` are the two ways the movie
jobs read CSV: with names from the header and inferred types, or without a
header as text columns ``_c0`` .. ``_cN``.  ``write_csv`` writes a table so
that both readers give every value back unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Reader and writer settings under which every value survives a round trip:
# RFC 4180 quoting (a quote inside a quoted value is doubled), no trimming,
# NULL as an empty field and an empty string as "".
ROUND_TRIP_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# Spark's reader turns both an empty field and a quoted empty string ("")
# into NULL when its null text is the empty string.  Reading with a null text
# that data does not hold makes the parser return it only for unquoted empty
# fields, which then read as NULL, while "" stays an empty string.
_READ_NULL = "\u0000\u0001null\u0001\u0000"

_WIDER = {
    T.ByteType(): T.LongType(),
    T.ShortType(): T.LongType(),
    T.IntegerType(): T.LongType(),
    T.FloatType(): T.DoubleType(),
}


def write_csv(
    df: DataFrame,
    path: str,
    header: bool = True,
    max_records_per_file: int = 250_000,
    mode: str = "errorifexists",
) -> None:
    """Write ``df`` as comma-separated files that read back unchanged.

    Values keep their white space, commas and quotes (quoted where needed),
    NULL is an empty field and the empty string is ``""``.  Files are cut at
    ``max_records_per_file`` rows so readers can split the work by file even
    when values span lines.
    """
    (
        df.write.mode(mode)
        .options(**ROUND_TRIP_OPTIONS)
        .option("lineSep", "\n")
        .option("header", str(header).lower())
        .option("maxRecordsPerFile", max_records_per_file)
        .csv(path)
    )


def csv_field(c: Column, kind: str) -> Column:
    """A value as CSV text that reads back unchanged: quoted if it holds a comma,
    quote or line break, begins or ends with white space, or is the empty string;
    NULL as an empty field."""
    text = c.cast("string")
    if kind == "string":
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        text = F.when(text.rlike(r'[,"\r\n]|^\s|\s\z|^\z'), quoted).otherwise(text)
    return F.coalesce(text, F.lit(""))


def write_csv_lines(df: DataFrame, path: str, line_sep: str = "\r\n") -> None:
    """Write ``df`` as CSV files with a header line and any line end.

    Spark's CSV writer changes line breaks inside values to the line end it is
    given.  Here the lines are built as text, so values keep theirs.  Every task
    puts the header before its first line; one more file holds the header alone, so
    an empty table has one too.
    """
    line = F.concat_ws(",", *[csv_field(F.col(f"`{c}`"), kind) for c, kind in df.dtypes])
    header = ",".join(df.columns)
    # The low 33 bits count the rows of a partition from 0.
    first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    lines = df.select(F.when(first, F.concat(F.lit(header + line_sep), line)).otherwise(line).alias("value"))
    alone = df.sparkSession.range(0, 1, 1, 1).select(F.lit(header).alias("value"))
    lines.union(alone).write.option("lineSep", line_sep).option("maxRecordsPerFile", 0).text(path)


def _reader(spark: SparkSession, header: bool, multi_line: bool, options: dict):
    reader = spark.read.options(**ROUND_TRIP_OPTIONS).option("nullValue", _READ_NULL)
    reader = reader.option("header", str(header).lower())
    reader = reader.option("multiLine", str(multi_line).lower())
    return reader.options(**options)


def csv_header_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    text_columns: Iterable[str] = (),
    multi_line: bool = False,
    **options: str,
) -> DataFrame:
    """Read CSV with column names from the header and inferred types.

    With ``schema`` the files are read once with those types.  Without it,
    types are inferred from the text, then small numeric types are widened
    (int to bigint, float to double) and ``text_columns`` are kept as
    strings whatever they look like, so that a column of digit-only names is
    not misread as numbers.  The data is then read with that schema.

    ``multi_line=True`` reads quoted values that span lines; each file is
    then read by one task, so use it for files of bounded size (such as
    ``write_csv`` makes).  Without it, large files are split between tasks.

    Inference reads every row of every file, so a value that needs a wider
    type counts wherever it stands; callers who know the types save that pass
    with ``schema``.  Lines may end in ``\\n``, ``\\r\\n`` or ``\\r``; pass the
    files' own line end as ``lineSep`` where values hold others.
    """
    if schema is None:
        inferred = _reader(spark, True, multi_line, options).option("inferSchema", "true").csv(path).schema
        keep_text = set(text_columns)
        schema = T.StructType(
            [
                T.StructField(
                    f.name,
                    T.StringType() if f.name in keep_text else _WIDER.get(f.dataType, f.dataType),
                    True,
                )
                for f in inferred.fields
            ]
        )
    return _reader(spark, True, multi_line, options).schema(schema).csv(path)


def csv_positional_scan(
    spark: SparkSession, path: str, multi_line: bool = False, columns: int | None = None, **options: str
) -> DataFrame:
    """Read headerless CSV as text columns ``_c0`` .. ``_cN``; nothing is cast.

    With ``columns``, that many are read, also from files without rows; else
    their number is that of the first line.  ``multi_line`` and line ends as
    for ``csv_header_scan``.
    """
    reader = _reader(spark, False, multi_line, options)
    if columns is not None:
        reader = reader.schema(", ".join(f"_c{i} string" for i in range(columns)))
    return reader.csv(path)
