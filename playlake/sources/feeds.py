"""Inbound play feeds: CSV lines, one-record-per-line XML, JSON messages.

Each reader returns the ten raw text fields of a play (see `RAW_PLAY`) and keeps
the position of the record (file and line, or topic partition, offset and array
element) so rejected records can be traced back. Parsing uses Spark's own
`from_csv`, `from_xml` and `from_json`; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlake.schema import FEED_LINES, RAW_PLAY, RAW_PLAY_FIELDS
from playlake.session import stored

# CSV dialect of the inbound files: comma separated, double quotes, a doubled
# quote inside a quoted field is one quote, values are kept with their spaces.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

#: Inbound files are read by at most this many tasks for each core.
TASKS_PER_CORE = 8

_NAME = r"[A-Za-z_][\w.:-]*"
_ATTRIBUTES = r"""(?:\s+[\w.:-]+\s*=\s*(?:"[^"]*"|'[^']*'))*\s*"""
_BLANK = " \t\r\n"


def _fields(struct: Column) -> list[Column]:
    return [struct.getField(name).alias(name) for name in RAW_PLAY_FIELDS]


def parse_csv_lines(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """Raw plays from a table of CSV lines (`file_name`, `line_no`, `line`).

    Line 1 of every file is skipped, header or not, as a header-aware reader
    does. A trailing carriage return is dropped and blank lines give no row.
    Fields bind by position; a short line leaves later fields NULL, extra
    fields are ignored and an empty field is NULL. With `keep_line` the raw
    line is kept as a last column for tracing.
    """
    text = F.regexp_replace(F.col("line"), r"\r$", "")
    extra = ["line"] if keep_line else []
    return (
        lines.where((F.col("line_no") != 1) & (text != ""))
        .select("file_name", "line_no", *extra, F.from_csv(text, RAW_PLAY.simpleString(), CSV_OPTIONS).alias("r"))
        .select("file_name", "line_no", *_fields(F.col("r")), *extra)
    )


def _is_one_element(line: Column) -> Column:
    """Whether a line, which begins with a well-formed element, is that element alone.

    Mostly the first closing tag of the root's name ends the line. Otherwise (a child named like the root, a
    comment, a second element) the depth of all tags tells: it comes back to zero at the last one only.
    """
    text = F.btrim(line, F.lit(_BLANK))
    closing = F.concat(F.lit("</"), F.regexp_extract(text, f"^<({_NAME})", 1))
    plain = F.position(closing, text) == F.length(text) - F.length(closing)
    without = F.regexp_replace(text, r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>", "")
    tags = F.regexp_extract_all(without, F.lit(f"<(?:/{_NAME}\\s*|{_NAME}{_ATTRIBUTES}/?)>"), F.lit(0))

    def walk(at: Column, tag: Column) -> Column:
        depth = at["depth"] + F.when(tag.startswith("</"), -1).when(tag.endswith("/>"), 0).otherwise(1)
        return F.struct(depth.alias("depth"), (at["ends"] + (depth == 0).cast("int")).alias("ends"))

    walked = F.aggregate(tags, F.struct(F.lit(0).alias("depth"), F.lit(0).alias("ends")), walk)
    whole = text.rlike(f"^<{_NAME}") & text.rlike(f"(?:</{_NAME}\\s*|/)>$")
    return F.when(plain & text.endswith(">"), True).otherwise(whole & (walked["depth"] == 0) & (walked["ends"] == 1))


def parse_xml_lines(lines: DataFrame) -> DataFrame:
    """Raw plays from a table of XML lines, one record per line, any root tag.

    Each field is the text of the root's direct child of that name: entities
    decoded, surrounding white space trimmed, an empty tag `''`, an absent tag
    NULL, and the last of repeated tags. A line that is not one well-formed
    element (a prolog, a truncated record, an empty line) keeps its row with
    all ten fields NULL.
    """
    schema = T.StructType([*RAW_PLAY.fields, T.StructField("_corrupt_record", T.StringType())])
    # The parser ignores the case of tags. Field names have no capitals, so tags that have some get another name.
    exact = F.regexp_replace("line", r"<(/?)(?=[a-z_0-9.:-]*+[A-Z])", "<$1_")
    parsed = F.from_xml(exact, schema.simpleString(), {"mode": "PERMISSIVE"})
    rows = lines.select("file_name", "line_no", "line", parsed.alias("r"))
    # The parser also stops after the first element.
    well_formed = F.col("r._corrupt_record").isNull() & _is_one_element(F.col("line"))
    return rows.select("file_name", "line_no", F.when(well_formed, F.col("r")).alias("r")).select("file_name", "line_no", *_fields(F.col("r")))


def read_feed_lines(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """The lines of all text files below `folder` whose name fits `pattern`, as (`file_name`, `line_no`, `line`).

    `file_name` is the path below the folder. Large files are read in blocks by several tasks; a line's number
    is its place in its block plus the lines of the blocks before it. Thousands of small files are read by a few
    tasks for each core, as a task for every handful of them would take longer than their lines.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder).toUri().getPath()
    text = (
        spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).option("lineSep", "\n").text(folder)
    )
    below = F.split_part("_metadata.file_path", F.lit(f"{root}/"), F.lit(2))
    lines = stored(
        text.select(
            below.alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("line"),
        ).coalesce(TASKS_PER_CORE * spark.sparkContext.defaultParallelism),
        "lines",
    )
    blocks = lines.groupBy("file_name", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file_name", "block", (F.col("first") - F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("zero"))
    number = (F.col("place") - F.col("zero") + 1).cast("int").alias("line_no")
    return lines.join(blocks, ["file_name", "block"]).select("file_name", number, "line")


def empty_feed_lines(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], FEED_LINES)


_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _whole_json(value: Column) -> Column:
    """The text if it is one JSON value with nothing after it, else NULL.

    The parser ignores what follows a value. Mostly the first closing bracket ends the text, so nothing follows.
    Otherwise the text is parsed inside an array and inside an object, where a rest is an error or a second
    element; it takes both to catch a stray closing bracket of either kind.
    """
    text = F.btrim(value, F.lit(_BLANK))
    closing = F.when(text.startswith("["), "]").otherwise("}")
    listed = F.from_json(F.concat(F.lit("["), value, F.lit("]")), "array<string>", _STRICT_JSON)
    named = F.from_json(F.concat(F.lit('{"v":'), value, F.lit("}")), "map<string,string>", _STRICT_JSON)
    return F.when((F.position(closing, text) == F.length(text)) | ((F.size(listed) == 1) & (F.size(named) == 1)), value)


#: A number with a fraction or an exponent, followed by complete strings only, so not inside one.
_FRACTION = r'(?<=[:,\[\s])(-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=\s*[,}\]])(?=[^"]*+(?:"(?:[^"\\]|\\.)*+"[^"]*+)*+$)'


def _play_events(value: Column) -> Column:
    """The plays of a message as an array of raw fields, NULL if it is not valid.

    The parser would write 12.70 as 12.7, so messages with such numbers get them in quotes first.
    """
    quoted = F.when(value.rlike(r'"\s*:\s*-?\d+[.eE]'), F.regexp_replace(value, _FRACTION, '"$1"')).otherwise(value)
    return F.from_json(F.when(_whole_json(value).isNotNull(), quoted), T.ArrayType(RAW_PLAY), _STRICT_JSON)


def parse_json_messages(messages: DataFrame, keep: tuple[str, ...] = ("topic_partition", "msg_offset")) -> DataFrame:
    """One row per play event in a column `value` of JSON messages.

    A message is one object (element 0) or an array of objects (element
    numbers from 0, null elements skipped). Anything else gives no rows: NULL,
    empty or invalid text, scalars, and arrays holding a non-object. Keys are
    matched exactly; strings are kept as they are and numbers or booleans
    become their JSON text.
    """
    events = _play_events(F.col("value"))
    return (
        messages.select(*keep, F.posexplode(events).alias("element_no", "r"))
        .where(F.col("r").isNotNull())
        .select(*keep, F.col("element_no").cast(T.IntegerType()).alias("element_no"), *_fields(F.col("r")))
    )


def json_event_count(value: Column | str) -> Column:
    """Number of play events a message yields; NULL when it is not valid."""
    v = F.col(value) if isinstance(value, str) else value
    return F.size(F.filter(_play_events(v), lambda e: e.isNotNull()))
