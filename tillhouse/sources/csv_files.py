"""Read and write CSV directories: UTF-8, with a header, comma-delimited, and with quotes escaped by doubling.

Files of any size are read line by line, in input splits. Only an *odd* line (one with an odd number of quotes) can
start or end a multiline record. These lines are paired up before any text is concatenated.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    create_map,
    explode,
    floor,
    format_string,
    get,
    greatest,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_count,
    regexp_extract,
    replace,
    rtrim,
    sequence,
    sort_array,
    struct,
    substring_index,
    when,
)

from tillhouse.functions.arithmetic import coalesce_zero
from tillhouse.operators.frames import create_local_df, union_all
from tillhouse.operators.joins import flag_matches, lookup_join
from tillhouse.schema import INT, LONG, SOURCE_TABLES, TEXT, TIME, TableSpec
from tillhouse.session import fixed_split_session, materialize
from tillhouse.sources.records import parse_records

# Maximum length of a multiline record, so that an unmatched quote can't make a task run out of memory.
MAX_JOINED_CHARACTERS = 2**22

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|[^",]*+)'
_UNCLOSED_FIELD_PATTERN = rf'(?:{_FIELD_PATTERN},)*+"({_QUOTED_TEXT_PATTERN})\z'
# Match the candidate first, middle and last lines of a multiline record.
_OPENS_QUOTE_PATTERN = rf"\A{_UNCLOSED_FIELD_PATTERN}"
_CONTINUES_QUOTE_PATTERN = (
    rf'\A{_QUOTED_TEXT_PATTERN}(?:\z|",{_UNCLOSED_FIELD_PATTERN})'
)
_CLOSES_QUOTE_PATTERN = rf'\A{_QUOTED_TEXT_PATTERN}"(?:,{_FIELD_PATTERN})*+\r*\z'

_SPLIT_KEY = ["file_name", "split"]
_LINE_COLUMNS = ["target_table", *_SPLIT_KEY, "line_no", "value"]
_ROWS_PER_PARTITION = 2**33


def _format_csv_field(value: Column, is_timestamp: bool) -> Column:
    text = (
        substring_index(value.try_cast(TEXT), ".", 1)
        if is_timestamp
        else value.try_cast(TEXT)
    )
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return coalesce(when(text.rlike('[",\r\n]'), quoted), text, lit(""))


def write_csv(rows: DataFrame, path: str, line_sep: str = "\n") -> None:
    """Write CSV files to a new directory. Nulls become empty fields, and timestamps are truncated to seconds.

    Lines are formatted manually because Spark's CSV writer converts line breaks inside fields to ``line_sep``.
    """
    line = concat_ws(
        ",",
        *[
            _format_csv_field(rows[field.name], field.dataType == TIME)
            for field in rows.schema
        ],
    )
    header = when(
        monotonically_increasing_id() % _ROWS_PER_PARTITION == 0, ",".join(rows.columns)
    )
    rows.select(concat_ws(line_sep, header, line)).write.text(path, lineSep=line_sep)


def list_files(spark: SparkSession, paths: Collection[str]) -> DataFrame:
    """Return the ``file_name`` of every non-empty file without reading its contents."""
    return (
        spark.read.format("binaryFile")
        .load(list(paths))
        .select(col("_metadata.file_path").alias("file_name"))
    )


def _read_lines(
    spark: SparkSession, table: str, path: str, only: Sequence[str] | None
) -> DataFrame:
    """Read each line as ``value``, with its input ``split`` and a ``line`` ID that is consecutive within the split."""
    lines_df = spark.read.text(path, lineSep="\n")
    file_path = col("_metadata.file_path")
    return (lines_df if only is None else lines_df.filter(file_path.isin(only))).select(
        lit(table).alias("target_table"),
        file_path.alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line"),
        "value",
    )


def _read_lines_with_fixed_splits(
    spark: SparkSession, table: str, path: str
) -> DataFrame:
    """Like ``_read_lines``, but with splits and line IDs that are stable across scans, to avoid materializing."""
    lines_df = _read_lines(fixed_split_session(spark), table, path, None)
    # A union uses the session of its first DataFrame, so downstream steps run in the caller's session.
    return create_local_df(spark, [], lines_df.schema).unionByName(lines_df)


def _has_odd_quotes() -> Column:
    return (octet_length("value") - octet_length(replace("value", lit('"')))) % 2 == 1


def _is_blank(text: str) -> Column:
    return rtrim(text, lit("\r")) == ""


def _compute_split_offsets(lines_df: DataFrame) -> DataFrame:
    """Compute each split's line number offset (``shift``) and the number of odd lines that precede the split.

    Line numbers start at the header, which is the file's first non-blank line.
    """
    splits_df = lines_df.groupBy(*_SPLIT_KEY).agg(
        count("*").alias("lines"),
        F.min("line").alias("first"),
        F.min(when(~_is_blank("value"), col("line"))).alias("first_filled"),
        count_if(_has_odd_quotes()).alias("odd_lines"),
    )
    file_window = Window.partitionBy("file_name")
    line_offset = (
        F.sum("lines").over(file_window.orderBy("split")) - col("lines") - col("first")
    )
    return splits_df.withColumn("from_top", line_offset).select(
        *_SPLIT_KEY,
        (
            col("from_top")
            - F.min(col("first_filled") + col("from_top")).over(file_window)
            + 1
        ).alias("shift"),
        (
            F.sum("odd_lines").over(file_window.orderBy("split")) - col("odd_lines")
        ).alias("odd_before"),
        (F.sum("odd_lines").over(file_window) > 0).alias("may_join"),
    )


def _add_running_aggregates(
    lines_df: DataFrame, sums: Mapping[str, Column], maxima: Mapping[str, Column]
) -> DataFrame:
    """Add running sums and maxima over the preceding lines of each file, carrying them across splits."""
    aggs = {name: F.sum(value.cast(LONG)) for name, value in sums.items()} | {
        n: F.max(v) for n, v in maxima.items()
    }
    prior_splits = (
        Window.partitionBy("file_name")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_lines = (
        Window.partitionBy(*_SPLIT_KEY)
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_cols = [
        (F.sum if name in sums else F.max)(name).over(prior_splits).alias(name)
        for name in aggs
    ]
    split_aggs_df = lines_df.groupBy(*_SPLIT_KEY).agg(
        *[agg.alias(name) for name, agg in aggs.items()]
    )
    return lines_df.join(
        split_aggs_df.select(*_SPLIT_KEY, *carryover_cols), _SPLIT_KEY
    ).withColumns(
        {
            name: coalesce_zero(name) + coalesce_zero(aggs[name].over(prior_lines))
            for name in sums
        }
        | {name: greatest(name, aggs[name].over(prior_lines)) for name in maxima}
    )


def _room_in_open_field() -> Column:
    """Return the maximum length of a line's unclosed field, or 0 for non-text fields, which can't span lines."""
    max_lengths = {
        table.name: [
            (field.max_length or MAX_JOINED_CHARACTERS) * (field.type == TEXT)
            for field in table.fields
        ]
        for table in SOURCE_TABLES
    }
    length_map = create_map(*map(lit, chain.from_iterable(max_lengths.items())))
    return coalesce_zero(
        get(
            length_map[col("target_table")],
            regexp_count("value", lit(rf"\G{_FIELD_PATTERN},")),
        )
    )


def _find_multiline_spans(lines_df: DataFrame) -> DataFrame:
    """Pair each candidate closing line with the ``first_line`` of its record. Adjacent spans may share a line."""
    value = col("value")

    def unescaped_length(pattern: str) -> Column:
        return length(replace(regexp_extract(value, pattern, 1), lit('""'), lit('"')))

    line_stats_df = materialize(
        lines_df.select(
            *_SPLIT_KEY,
            "line_no",
            (length(value) + 1).alias("length"),
            (length(replace(value, lit('""'), lit('"'))) + 1).alias("unquoted_length"),
            when(value.rlike(_OPENS_QUOTE_PATTERN), _room_in_open_field()).alias(
                "room"
            ),
            (unescaped_length(_OPENS_QUOTE_PATTERN) + 1).alias("room_used"),
            when(
                ~value.rlike(rf"\A{_QUOTED_TEXT_PATTERN}\z"),
                unescaped_length(rf"\A({_QUOTED_TEXT_PATTERN})"),
            ).alias("ends_field_after"),
            (~value.rlike(_CONTINUES_QUOTE_PATTERN)).alias("ends_record"),
            value.rlike(_CLOSES_QUOTE_PATTERN).alias("closes"),
        )
    )
    offsets = {"offset": col("length"), "unquoted_offset": col("unquoted_length")}
    quoted_df = materialize(
        _add_running_aggregates(line_stats_df, offsets, {}).dropna(
            subset="ends_field_after"
        )
    )

    field_end = col("unquoted_offset") + col("ends_field_after")
    field_limit = (
        col("unquoted_offset") + col("unquoted_length") + col("room") - col("room_used")
    )
    opening_line = when(
        col("ends_record"),
        struct("line_no", "offset", "room", field_limit.alias("field_limit")),
    )
    text_ends_on_next_line = (col("opener.room") > 0) & (
        col("line_no") == col("opener.line_no") + 1
    )
    is_valid_field = (field_end <= col("opener.field_limit")) | text_ends_on_next_line
    within_record_limit = (
        col("offset") + col("length") - col("opener.offset") <= MAX_JOINED_CHARACTERS
    )
    closing_line = when(
        col("ends_record") & col("closes") & within_record_limit,
        struct("line_no", "split"),
    )
    return (
        _add_running_aggregates(quoted_df, {}, {"opener": opening_line})
        .filter(col("opener.field_limit").isNotNull())
        .groupBy("file_name", col("opener.line_no").alias("first_line"))
        .agg(F.max(closing_line).alias("closer"), bool_or(is_valid_field).alias("fits"))
        .filter(col("closer").isNotNull() & col("fits"))
        .select("file_name", "first_line", "closer.*")
    )


def _assign_lines_to_records(links: DataFrame) -> DataFrame:
    """Explode multiline spans into one row per line, tagged with the record's ``first_line``.

    In a chain of overlapping spans, keep every other span, starting with the first.
    """
    flagged_df = flag_matches(
        links,
        links.select("file_name", col("line_no").alias("first_line")),
        "is_chained",
    )
    if not flagged_df.filter("is_chained").isEmpty():
        indexed_df = materialize(
            _add_running_aggregates(flagged_df, {"place": lit(1)}, {})
        )
        chains_df = _add_running_aggregates(
            indexed_df, {}, {"start": when(~col("is_chained"), col("place"))}
        )
        links = materialize(
            chains_df.filter(
                ~col("is_chained") | ((col("place") - col("start")) % 2 == 0)
            )
        )
    return links.select(
        "file_name",
        "first_line",
        explode(sequence("first_line", "line_no")).alias("line_no"),
    )


def _concat_record_lines(lines_df: DataFrame, record_key: str) -> DataFrame:
    sorted_lines = sort_array(collect_list(struct("line_no", "value")))
    start_cols = [F.min(name).alias(name) for name in ("split", "line_no")]
    grouped = lines_df.groupBy("target_table", "file_name", record_key)
    return grouped.agg(
        *start_cols, array_join(sorted_lines.value, "\n").alias("value")
    ).select(*_LINE_COLUMNS)


def _merge_lines_permissive(lines_df: DataFrame) -> DataFrame:
    """Merge correctly quoted multiline records. Lines with an unmatched quote remain separate records."""
    line_map_df = _assign_lines_to_records(materialize(_find_multiline_spans(lines_df)))
    join_keys = ["file_name", "line_no"]
    single_line_df = lookup_join(lines_df, line_map_df, join_keys, "left_anti").select(
        *_LINE_COLUMNS
    )
    return single_line_df.unionByName(
        _concat_record_lines(
            lookup_join(lines_df, line_map_df, join_keys), "first_line"
        )
    )


def _merge_well_formed_lines(lines_df: DataFrame) -> DataFrame:
    """Merge lines assuming odd lines alternately open and close a record. An unmatched quote makes parsing fail."""
    prior_lines = (
        Window.partitionBy(*_SPLIT_KEY)
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts_df = lines_df.withColumn(
        "odd_before", col("odd_before") + count_if(_has_odd_quotes()).over(prior_lines)
    )
    is_multiline = (col("odd_before") % 2 == 1) | _has_odd_quotes()
    record_id = when(is_multiline, floor(col("odd_before") / 2)).otherwise(
        -col("line_no")
    )
    record_window = Window.partitionBy("target_table", "file_name", "record").orderBy(
        "line_no"
    )
    length_before = F.sum(length("value") + 1).over(record_window) - length("value") - 1
    # Truncate an oversized record inside its quotes, so that it fails as malformed instead of exhausting memory.
    lengths_df = counts_df.withColumn("record", record_id).withColumn(
        "length_before", length_before
    )
    return _concat_record_lines(
        lengths_df.filter(col("length_before") <= MAX_JOINED_CHARACTERS), "record"
    )


class _CsvLines:
    """Raw CSV lines for one or more tables. The splits of ``lines_df`` must be stable across scans."""

    def __init__(self, lines_df: DataFrame):
        self._lines = lines_df
        self._splits = materialize(_compute_split_offsets(self._lines))
        self.has_odd_lines = not self._splits.filter("may_join").isEmpty()

    def numbered(self, may_join: bool) -> DataFrame:
        """Return numbered lines from the header onward. ``may_join`` selects files with or without odd lines."""
        splits_df = self._splits.filter(col("may_join") == may_join)
        df = lookup_join(self._lines, splits_df, _SPLIT_KEY).withColumn(
            "line_no", col("line") + col("shift")
        )
        return df.filter(col("line_no") > 0)


def _lines_to_records(lines_df: DataFrame, number: Column) -> DataFrame:
    return lines_df.select(
        "target_table",
        "file_name",
        number.alias("record_no"),
        col("value").alias("record_text"),
    )


def read_records(
    spark: SparkSession, paths: Mapping[str, str], only: Sequence[str] | None = None
) -> DataFrame:
    """Read raw, possibly malformed records from each table's file or directory. ``only`` restricts the files read.

    Lines are merged into one record only if the result is correctly quoted and the first line's unclosed field is a
    text field that ends on the next line or within its declared length. This prevents an unmatched quote or a
    truncated record from consuming subsequent records.
    """
    lines = _CsvLines(
        materialize(
            union_all(
                _read_lines(spark, table, path, only) for table, path in paths.items()
            )
        )
    )
    records_df = _lines_to_records(
        lines.numbered(may_join=False), col("line_no").cast(INT)
    )
    if not lines.has_odd_lines:
        return records_df
    merged_df = _add_running_aggregates(
        materialize(_merge_lines_permissive(lines.numbered(may_join=True))),
        {"before": lit(1)},
        {},
    )
    return records_df.unionByName(
        _lines_to_records(merged_df, (col("before") + 1).cast(INT))
    )


def read_csv(spark: SparkSession, path: str, table: TableSpec) -> DataFrame:
    """Read a CSV file or directory, applying the table's schema by column position. Empty fields become null.

    Headers and blank lines are skipped. Any malformed record fails the read with its file name, line number and
    parse error. The result is evaluated lazily, so the files must not change until it has been consumed.
    """
    lines = _CsvLines(_read_lines_with_fixed_splits(spark, table.name, path))
    records_df = lines.numbered(may_join=False).select(*_LINE_COLUMNS)
    if lines.has_odd_lines:
        records_df = records_df.unionByName(
            _merge_well_formed_lines(lines.numbered(may_join=True))
        )
    parsed_df = parse_records(
        _lines_to_records(records_df.filter(~_is_blank("value")), col("line_no")), table
    )
    parse_error = raise_error(
        format_string("%s, line %d: %s", "file_name", "record_no", "flaw")
    )
    # A generator validates every record regardless of column pruning and, unlike a filter, doesn't parse it twice.
    row = when(col("flaw").isNull(), array(struct(*table.columns))).otherwise(
        parse_error
    )
    return parsed_df.select(inline(row))
