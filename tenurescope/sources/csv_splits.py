"""Find record boundaries in parallel in large CSV files with multiline quoted fields.

Whether a line break ends a record depends on every quote before it. However, each line can be
summarized independently as a state transition: whether it ends inside quotes if it starts outside
them, and if it starts inside them. Transitions compose, so a prefix scan resolves every state:

1. Each file split composes the transitions of its lines, for both possible initial states.
2. The split summaries, one row each, are composed in file order. This gives the position of each
   split's first record and the number of lines and records before the split.
3. Lines that precede a split's first record are assigned to the split where their record started
   and concatenated there.

A split is simple (`is_calm`) if none of its lines is blank or opens a quote without closing it.
Each of its records is a single line, so they are numbered in place. Only the other splits are
shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tenurescope.operators.joins import MAX_BROADCAST_ROWS
from tenurescope.sources.scratch import materialize

# As in Spark's CSV reader, a quote opens only at the start of a field. An unescaped quote closes
# it unless followed by whitespace and more text. The field then extends to the next comma.
_QUOTED_FIELD_TAIL_PATTERN = r'(?:[^"]++|""|"[\x00-\x20]++[^,])*+"[^,]*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_FIELD_TAIL_PATTERN}|(?!")[^,]*+)'
_REMAINING_FIELDS_PATTERN = rf"(?:,{_FIELD_PATTERN})*+\z"

_SPLIT_KEY = ["file", "split"]
_INITIAL_QUOTE_STATES = {"from_outside": False, "from_inside": True}


def read_file_lines(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read the lines of a file or folder with their file URI (`origin`), split offset and line ID."""
    return spark.read.text(path, lineSep=line_end or "\n").select(
        F.col("_metadata.file_path").alias("origin"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"),
        "value",
    )


def assemble_records(lines: DataFrame, line_end: str | None = None) -> DataFrame:
    """Assemble the output of `read_file_lines` into CSV records.

    Returns `origin`, `record_no`, `first_line` and `csv_text`. Records and lines are numbered from
    1 in each file. If `line_end` is omitted, each record may end in LF or CRLF. Empty lines between
    records are skipped. An unterminated quote consumes the rest of its file.
    """
    lines = materialize(
        _with_quote_state(lines, blanks=[""] if line_end else ["", "\r"])
    )
    line_offset = F.col("line") - F.col("first")
    numbered_lines = lines.join(
        _materialize_split_lookup(_compute_split_offsets(lines)), _SPLIT_KEY
    ).withColumns(
        {
            "first_line": F.col("lines_before") + line_offset + 1,
            "is_own": F.coalesce(line_offset >= F.col("leading"), F.lit(False)),
        }
    )
    is_record = F.col("is_calm") & F.col("is_own")
    record_no = F.col("records_before") + line_offset - F.col("leading") + 1
    single_line_records = numbered_lines.filter(is_record).select(
        "origin", record_no, "first_line", "value"
    )
    records = _merge_record_lines(
        numbered_lines.filter(~is_record), line_end or "\n"
    ).union(single_line_records)
    if line_end:
        return records
    return records.withColumn("csv_text", F.regexp_replace("csv_text", r"\r\z", ""))


def _with_quote_state(lines: DataFrame, blanks: list[str]) -> DataFrame:
    """Flag whether each line ends inside quotes when starting `from_outside` or `from_inside` them."""
    text = F.col("value")
    has_quote = text.contains('"')
    return lines.withColumns(
        {
            "file": F.xxhash64("origin"),
            "is_blank": text.isin(blanks),
            "from_outside": has_quote
            & ~text.rlike(rf"\A{_FIELD_PATTERN}{_REMAINING_FIELDS_PATTERN}"),
            "from_inside": ~has_quote
            | ~text.rlike(
                rf"\A{_QUOTED_FIELD_TAIL_PATTERN}{_REMAINING_FIELDS_PATTERN}"
            ),
        }
    )


def _materialize_split_lookup(splits: DataFrame) -> DataFrame:
    """Materialize per-split metadata and add a broadcast hint if it is small enough."""
    lookup = materialize(splits)
    return F.broadcast(lookup) if lookup.count() <= MAX_BROADCAST_ROWS else lookup


def _composed(steps: DataFrame, in_order: WindowSpec) -> DataFrame:
    """Add the quote state before and after each step, for both possible initial states.

    Each step is a transition that preserves the state, flips it or resets it to a constant. The
    current state is therefore the value of the last reset, flipped once for each later flip.
    """
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    with_parity = steps.withColumn(
        "odd_flips", F.count_if(from_outside & ~from_inside).over(in_order) % 2 == 1
    )
    odd_flips = F.col("odd_flips")
    last_reset = F.last(
        F.when(from_outside == from_inside, from_outside != odd_flips), True
    ).over(in_order)

    def is_open_after(initial_state: bool) -> Column:
        return F.coalesce(last_reset, F.lit(initial_state)) != odd_flips

    def is_open_before(name: str) -> Column:
        return F.lag(f"open_after_{name}", 1, _INITIAL_QUOTE_STATES[name]).over(
            in_order
        )

    with_end_states = with_parity.withColumns(
        {
            f"open_after_{name}": is_open_after(_INITIAL_QUOTE_STATES[name])
            for name in _INITIAL_QUOTE_STATES
        }
    )
    return with_end_states.withColumns(
        {f"open_before_{name}": is_open_before(name) for name in _INITIAL_QUOTE_STATES}
    )


def _summarize_splits(lines: DataFrame) -> DataFrame:
    """Reduce each split to one transition, counting `records` and `leading` lines per initial state."""
    first_closing_line = F.min(F.when(~F.col("from_inside"), F.col("line")))
    split_stats = materialize(
        lines.groupBy(_SPLIT_KEY).agg(
            F.min("line").alias("first"),
            F.count("*").alias("lines"),
            F.bool_and(~F.col("from_outside") & ~F.col("is_blank")).alias("is_calm"),
            (F.max("line") - first_closing_line).alias("after_closing"),
        )
    )
    split_columns = [*_SPLIT_KEY, "first", "lines", "is_calm"]
    lines_after_closing = F.col("after_closing")
    simple_splits = split_stats.filter("is_calm").select(
        *split_columns,
        F.lit(False).alias("from_outside"),
        lines_after_closing.isNull().alias("from_inside"),
        F.array("lines", F.coalesce(lines_after_closing, F.lit(0))).alias("records"),
        F.array(F.lit(0), F.col("lines") - lines_after_closing).alias("leading"),
    )

    lines_to_scan = lines.join(
        _materialize_split_lookup(split_stats.filter("NOT is_calm")), _SPLIT_KEY
    )
    line_states = _composed(
        lines_to_scan, Window.partitionBy(_SPLIT_KEY).orderBy("line")
    )
    record_start_flags = [
        ~F.col(f"open_before_{name}") & ~F.col("is_blank")
        for name in _INITIAL_QUOTE_STATES
    ]
    scanned_splits = line_states.groupBy(split_columns).agg(
        *[F.max_by(f"open_after_{name}", "line") for name in _INITIAL_QUOTE_STATES],
        F.array(*map(F.count_if, record_start_flags)),
        F.array(
            *[
                F.min(F.when(is_start, F.col("line"))) - F.col("first")
                for is_start in record_start_flags
            ]
        ),
    )
    return simple_splits.union(scanned_splits)


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Compute each split's line and record offsets, and the `leading` lines before its first record.

    A split in which records start is identified by its `records_before` offset. `earlier_owner`
    identifies the nearest such split before the current one.
    """
    file_window = Window.partitionBy("file").orderBy("split")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    state_index = F.col("open_before_from_outside").cast("int")
    offsets = {
        f"{name}_before": F.coalesce(F.sum(name).over(preceding_window), F.lit(0))
        for name in ("lines", "records")
    }
    owner = F.when(F.col("records") > 0, F.col("records_before"))
    return (
        _composed(_summarize_splits(lines), file_window)
        .withColumns(
            {name: F.get(name, state_index) for name in ("records", "leading")}
        )
        .withColumns(offsets)
        .withColumn("earlier_owner", F.max(owner).over(preceding_window))
        .select(*_SPLIT_KEY, "first", "is_calm", "leading", *offsets, "earlier_owner")
    )


def _merge_record_lines(lines: DataFrame, line_end: str) -> DataFrame:
    """Partition lines by the split where their record started, and concatenate them per record."""
    owner = F.when(F.col("is_own"), F.col("records_before")).otherwise(
        F.col("earlier_owner")
    )
    owner_window = Window.partitionBy("origin", "owner").orderBy("first_line")
    is_continuation = F.col("open_before_from_outside")
    sorted_lines = F.sort_array(F.collect_list(F.struct("first_line", "value")))
    return (
        _composed(lines.withColumn("owner", owner), owner_window)
        .filter(is_continuation | ~F.col("is_blank"))
        .withColumn(
            "record_no",
            F.col("owner") + F.count_if(~is_continuation).over(owner_window),
        )
        .groupBy("origin", "owner", "record_no")
        .agg(
            F.min("first_line").alias("first_line"),
            F.array_join(sorted_lines.value, line_end).alias("csv_text"),
        )
        .drop("owner")
    )
