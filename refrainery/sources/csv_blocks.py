"""Split large CSV files into rows in parallel, supporting line breaks inside quoted fields.

A line starts a row unless it begins inside a quoted field. Each file block computes its final quote state and row
count for both possible initial states (outside or inside quotes). A prefix scan over the blocks then resolves each
block's actual initial state and row offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from refrainery.execution import (
    broadcast_if_small,
    checkpoint_with_metrics,
    estimate_table_bytes,
)

# A field is either fully quoted, or contains no line break and does not start with a quote.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,\r\n]*+)'
ROW_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\r?\z"


class CsvBlocks:
    """The lines of the CSV files at ``path``, with each block's initial quote state and row offset.

    ``regular`` is true if every field matches ``FIELD_PATTERN``, which is required to detect row boundaries.
    ``one_line_rows`` is true if no field contains a line break.
    """

    def __init__(self, spark: SparkSession, path: str):
        text = F.col("value")
        self._lines = spark.read.text(path, lineSep="\n").select(
            F.xxhash64("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("line"),
            F.array(_ends_in_quotes(False), _ends_in_quotes(True)).alias("ends"),
            text.isin("", "\r").alias("blank"),
            text,
        )
        blocks, metrics = checkpoint_with_metrics(
            _compute_block_offsets(self._lines),
            faults=F.sum("faults"),
            breaks=F.sum("breaks"),
            size=estimate_table_bytes(),
        )
        self._blocks = broadcast_if_small(
            blocks.select("file", "block", "case", "rows_before"), metrics["size"]
        )
        self.regular = not metrics["faults"]
        self.one_line_rows = not metrics["breaks"]

    def rows(self, num_partitions: int) -> DataFrame:
        """Return each row's ``text`` and 1-based number within its file (``row``). Requires ``regular`` files."""
        lines = _with_initial_quote_state(
            self._lines.join(self._blocks, ["file", "block"]), _block_window()
        )
        lines = lines.withColumn("quoted", F.col("begins")[F.col("case")] == 1)
        is_start = _is_row_start(F.col("quoted"))
        numbered = lines.withColumn(
            "row", F.col("rows_before") + F.count_if(is_start).over(_block_window())
        )
        row_lines = F.sort_array(F.collect_list(F.struct("block", "line", "value")))[
            "value"
        ]
        text = F.rtrim(F.array_join(row_lines, "\n"), F.lit("\r")).alias("text")
        repartitioned = numbered.filter(is_start | F.col("quoted")).repartition(
            num_partitions, "file", "row"
        )
        return repartitioned.groupBy("file", "row").agg(text).drop("file")


def _compute_block_offsets(lines: DataFrame) -> DataFrame:
    """Compute each block's initial quote state (``case``) and row offset (``rows_before``).

    Also count its malformed lines (``faults``) and lines with a line break inside a field (``breaks``).
    """
    text = F.col("value")
    end_states = F.col("ends")
    start_states = F.col("begins")

    def is_well_formed(state: int) -> Column:
        return (end_states[state] == 0) | F.concat(
            F.lit('"' * state), text, F.lit('"')
        ).rlike(ROW_PATTERN)

    def count_rows_and_errors(state: int) -> Column:
        is_start = _is_row_start(start_states[state] == 1)
        is_valid = F.col("fits")[start_states[state]]
        return F.struct(
            F.count_if(is_start).alias("rows"), F.count_if(~is_valid).alias("faults")
        )

    flags = {
        "fits": F.array(is_well_formed(0), is_well_formed(1)),
        "broken": (end_states[0] == 1) | text.rlike(r"\r(?!\z)"),
    }
    lines = _with_initial_quote_state(
        lines.withColumns(flags).drop("value"), _block_window()
    )
    blocks = lines.groupBy("file", "block").agg(
        F.array(
            *(F.max_by(end_states[start_states[state]], "line") for state in (0, 1))
        ).alias("ends"),
        F.count_if("broken").alias("breaks"),
        F.array(count_rows_and_errors(0), count_rows_and_errors(1)).alias("tallies"),
    )
    file_window = Window.partitionBy("file").orderBy("block")
    blocks = _with_initial_quote_state(blocks, file_window).withColumns(
        {"case": start_states[0], "tally": F.col("tallies")[start_states[0]]}
    )
    unclosed_quote = F.when(
        F.lead("block").over(file_window).isNull(), end_states[F.col("case")]
    ).otherwise(0)
    return blocks.withColumns(
        {
            "rows_before": _exclusive_running_sum("tally.rows", file_window),
            "faults": F.col("tally.faults") + unclosed_quote,
        }
    )


def _ends_in_quotes(starts_in_quotes: bool) -> Column:
    """Return 0 if the line completes a row from the given initial quote state, otherwise 1."""
    return (~F.concat(F.lit('"' * starts_in_quotes), "value").rlike(ROW_PATTERN)).cast(
        "int"
    )


def _with_initial_quote_state(segments: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``begins``: each segment's initial quote state, for both possible initial states of the first segment.

    A segment is a line or block, and a state is 1 inside quotes or 0 outside. ``ends`` holds a segment's final state
    for each of its own initial states. A segment therefore preserves, toggles or resets the state, and only the
    toggles since the last reset matter.
    """
    end_if_unquoted = F.col("ends")[0]
    end_if_quoted = F.col("ends")[1]
    with_toggles = segments.withColumn(
        "turn", (end_if_unquoted > end_if_quoted).cast("int")
    ).withColumn("turns", _exclusive_running_sum("turn", window))
    reset_value = F.when(
        end_if_unquoted == end_if_quoted, end_if_unquoted + F.col("turns")
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    with_last_reset = with_toggles.withColumn(
        "settled", F.last(reset_value, ignorenulls=True).over(preceding_window)
    )
    start_states = (
        ((F.coalesce("settled", F.lit(state)) + F.col("turns")) % 2).cast("int")
        for state in (0, 1)
    )
    return with_last_reset.withColumn("begins", F.array(*start_states)).drop(
        "turn", "turns", "settled"
    )


def _is_row_start(starts_in_quotes: Column) -> Column:
    """Return whether a line starts a row, meaning it begins outside quotes and is not blank."""
    return ~starts_in_quotes & ~F.col("blank")


def _block_window() -> WindowSpec:
    return Window.partitionBy("file", "block").orderBy("line")


def _exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(window) - F.col(column)
