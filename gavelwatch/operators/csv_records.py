"""Reassemble CSV lines into records when quoted fields contain line breaks.

Spark's ``multiLine`` reader assigns a whole file to one task, because a task that starts mid-file cannot know
whether it is inside quotes. Here each task tracks both initial states. Each line is a transition on the quote state
(inside or outside); for well-formed text it depends only on the parity of the line's quotes. Transitions compose, so
each split reduces to a single one, and a prefix scan over a file's splits gives every split its actual initial state.

The two states converge at a split's first quoted field, so nearly all records are assembled in the task that reads
them. Only fragments at split boundaries are shuffled. Quoting follows Python's ``csv`` module: a quote that does not
open a field is literal text, and outside quotes a record ends at LF, CR LF or CR.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gavelwatch.functions.sql import to_columns, text
from gavelwatch.operators.ordering import add_running_totals
from gavelwatch.operators.skew import lookup_join
from gavelwatch.sources.csv_files import RawFiles
from gavelwatch.sources.scratch import materialize

# Longer records raise an error: they indicate an unclosed quote, which would consume the rest of the file.
MAX_RECORD_BYTES = 128 * 2**20

_SPLIT_KEYS = ["file_name", "split_start"]

# Patterns for a line that ends inside quotes: the first if it starts outside quotes, the second if it starts inside.
_IN_QUOTES = '[^"]*+(?:""[^"]*+)*+'
_REST_OF_FIELD = '(?:[^",][^,]*+)?,'
_OPEN_QUOTE_PATTERN = f'(?:(?:"{_IN_QUOTES}")?{_REST_OF_FIELD})*+"{_IN_QUOTES}'
_ENDS_IN_QUOTES_PATTERNS = (
    rf"\A{_OPEN_QUOTE_PATTERN}\z",
    rf'\A{_IN_QUOTES}(?:"{_REST_OF_FIELD}{_OPEN_QUOTE_PATTERN})?\z',
)

# Whether a fragment starts and ends inside quotes, given that its split starts outside (0) or inside (1) quotes.
_QUOTE_STATE_COLUMNS = ("starts_0", "starts_1", "ends_0", "ends_1")

_TRIM_LINE_ENDING_EXPR = r"trim(TRAILING '\r\n' FROM line) AS line"


def read_records(lines: DataFrame) -> RawFiles:
    """Assemble CSV records from ``read_text`` output or a ``stream_text`` batch, preserving embedded line breaks.

    An initial short-circuiting scan looks for any line that is not exactly one record. If there is none,
    nothing is joined, materialized or passed through Python.
    """
    has_unclosed_quote = (
        f"""contains(line, '"') AND line RLIKE {text(_ENDS_IN_QUOTES_PATTERNS[0])}"""
    )
    if lines.filter(
        rf"{has_unclosed_quote} OR contains(line, '\r') AND instr(line, '\r') < length(line)"
    ).isEmpty():
        records = lines.selectExpr(*_SPLIT_KEYS, _TRIM_LINE_ENDING_EXPR)
        first_splits = records.filter("split_start = 0").selectExpr(
            "*", "monotonically_increasing_id() AS read_order"
        )
        headers = first_splits.groupBy("file_name").agg(
            *to_columns("min_by(line, read_order) AS header")
        )
    else:
        records = _join_multiline_records(lines).selectExpr(
            *_SPLIT_KEYS, "piece", _TRIM_LINE_ENDING_EXPR
        )
        headers = records.filter("split_start = 0 AND piece = 0").selectExpr(
            "file_name", "line AS header"
        )
    return RawFiles(records.select("file_name", "line"), headers)


def _join_multiline_records(lines: DataFrame) -> DataFrame:
    """Join lines into records. Fragments are materialized because a second scan may split the files differently."""
    state_fields = ", ".join(f"{name} BOOLEAN" for name in _QUOTE_STATE_COLUMNS)
    schema = f"file_name STRING, split_start BIGINT, piece BIGINT, {state_fields}, content BINARY"
    fragments = materialize(
        lines.selectExpr(
            *_SPLIT_KEYS, r"binary(concat(line, '\n')) AS line"
        ).mapInArrow(_build_record_fragments, schema)
    )
    resolved = lookup_join(
        fragments,
        materialize(_resolve_split_quote_states(fragments)),
        _SPLIT_KEYS,
        "inner",
    ).selectExpr(
        *_SPLIT_KEYS,
        "piece",
        "string(content) AS line",
        "int(NOT if(is_inside, starts_1, starts_0)) AS opens",
        "NOT if(is_inside, starts_1 OR ends_1, starts_0 OR ends_0) AS is_whole",
    )
    partial_records = materialize(resolved.filter("NOT is_whole"))
    size_check_expr = f"""
        if(sum(octet_length(line)) OVER (PARTITION BY file_name, opens_so_far) <= {MAX_RECORD_BYTES},
           line,
           raise_error(concat('A quoted field is never closed, or far too long, in ', file_name))) AS line"""
    reassembled = (
        add_running_totals(
            partial_records, ["file_name"], ["split_start", "piece"], ["opens"]
        )
        .selectExpr("* EXCEPT (line)", size_check_expr)
        .groupBy("file_name", "opens_so_far")
        .agg(
            *to_columns(
                "sort_array(collect_list(struct(split_start, piece, line))) AS parts"
            )
        )
        .selectExpr(
            "file_name",
            "parts[0].split_start",
            "parts[0].piece",
            "array_join(parts.line, '')",
        )
    )
    return (
        resolved.filter("is_whole")
        .select(*_SPLIT_KEYS, "piece", "line")
        .union(reassembled)
    )


def _resolve_split_quote_states(fragments: DataFrame) -> DataFrame:
    """Determine whether each split starts inside quotes.

    Take the end state of the last split that ends the same way from either initial state, then apply later toggles.
    The per-file window holds one row per split, no more than Spark keeps in its own scan plan.
    """
    file_window = "OVER (PARTITION BY file_name ORDER BY split_start)"
    last_known_state = (
        f"last(if(ends_0 = ends_1, ends_0 != flipped, NULL)) IGNORE NULLS {file_window}"
    )
    return (
        fragments.groupBy(*_SPLIT_KEYS)
        .agg(
            *to_columns(
                "max_by(ends_0, piece) AS ends_0", "max_by(ends_1, piece) AS ends_1"
            )
        )
        .selectExpr(
            "*", f"count_if(ends_0 AND NOT ends_1) {file_window} % 2 = 1 AS flipped"
        )
        .selectExpr(
            *_SPLIT_KEYS, f"nvl({last_known_state}, false) != flipped AS ends_inside"
        )
        .selectExpr(
            *_SPLIT_KEYS, f"lag(ends_inside, 1, false) {file_window} AS is_inside"
        )
    )


def _build_record_fragments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Group a task's lines into fragments, joining a line to the next if it ends inside quotes for both initial states."""
    current_split = None
    for batch in batches:
        run_ends = [pc.run_end_encode(batch[name]).run_ends for name in _SPLIT_KEYS]
        for start, stop in pairwise([0, *np.union1d(*run_ends)]):
            split_key = [batch[name][start] for name in _SPLIT_KEYS]
            if split_key != current_split:
                current_split = split_key
                start_states = np.array([[False], [True]])
                next_index = 0
            content = pc.binary_join(
                pa.ListArray.from_arrays([start, stop], batch["line"]), b""
            )[0].as_buffer()
            line_ends = _find_line_ends(np.frombuffer(content, np.uint8))
            end_states = _quote_states_after_lines(
                _slice_buffer(content, line_ends), start_states
            )
            is_boundary = np.append(~end_states[:, :-1].all(axis=0), True)
            states, num_fragments = (
                np.hstack([start_states, end_states[:, is_boundary]]),
                is_boundary.sum(),
            )
            keys = [
                *(pa.repeat(key, num_fragments) for key in split_key),
                next_index + np.arange(num_fragments),
            ]
            columns = [
                *keys,
                *states[:, :-1],
                *states[:, 1:],
                _slice_buffer(content, line_ends[is_boundary]),
            ]
            yield pa.record_batch(
                columns, [*_SPLIT_KEYS, "piece", *_QUOTE_STATE_COLUMNS, "content"]
            )
            start_states = states[:, -1:]
            next_index = next_index + num_fragments


def _find_line_ends(data: np.ndarray) -> np.ndarray:
    is_line_feed = data == ord("\n")
    return (
        np.flatnonzero(is_line_feed | (data == ord("\r")) & ~np.roll(is_line_feed, -1))
        + 1
    )


def _slice_buffer(content: pa.Buffer, end_offsets: np.ndarray) -> pa.Array:
    offsets = pa.py_buffer(np.append(0, end_offsets).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(end_offsets), [None, offsets, content]
    )


def _quote_states_after_lines(lines: pa.Array, start_states: np.ndarray) -> np.ndarray:
    """Return whether each line ends inside quotes, with one row per initial state in ``start_states``."""
    # Arrow's regex engine never backtracks, so it does not need possessive quantifiers.
    from_outside, from_inside = (
        pc.match_substring_regex(lines, pattern.replace("*+", "*")).to_numpy(
            zero_copy_only=False
        )
        for pattern in _ENDS_IN_QUOTES_PATTERNS
    )
    toggle_parity = np.logical_xor.accumulate(from_outside & ~from_inside)
    last_known_index = np.maximum.accumulate(
        np.where(from_outside == from_inside, np.arange(len(lines)), -1)
    )
    return (
        np.where(
            last_known_index < 0,
            start_states,
            (from_outside ^ toggle_parity)[last_known_index],
        )
        ^ toggle_parity
    )
