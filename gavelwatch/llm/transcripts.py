"""Parse raw chat transcripts into canonical turns with a hidden Markov model (HMM).

Speaker markers vary in format or are missing, and a reply may quote a line that looks like a marker,
so lines are not classified independently. A line's hidden state is its role and whether it starts or
continues a turn. Its observations are its speaker marker and a few shape features. Viterbi decoding
finds the most probable state sequence, and the resulting turns are rendered in a single format.

Feature extraction, counting and rendering are Spark expressions. Python only receives the feature codes.

A transcript too long for one row may be split into parts. Each part is joined with the speaker summary
of the full transcript and reduced to a small matrix of best state-to-state scores. These matrices
determine the boundary states, so parts can be decoded independently and still follow the global best path.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavelwatch.functions.sql import identifier
from gavelwatch.llm.expressions import let
from gavelwatch.llm.frames import materialize_large, sanitize_text
from gavelwatch.llm.words import list_array, list_offsets

# Common speaker labels for each role. Their reliability is learned from the training data.
ROLE_LABELS = {
    "system": ("system", "sys", "instructions", "context"),
    "user": ("user", "human", "customer", "question", "q"),
    "assistant": ("assistant", "ai", "bot", "agent", "model", "answer", "a"),
    "tool": ("tool", "function", "observation"),
}
ROLES = tuple(ROLE_LABELS)
_ALL_ROLE_LABELS = [
    label for role_labels in ROLE_LABELS.values() for label in role_labels
]

# State 2r starts a turn of role r, and state 2r + 1 continues it.
N_STATES = 2 * len(ROLES)

# Number of possible values for each line feature.
FEATURE_CARDINALITIES = {"marker": 4 * (len(ROLES) + 4), "length": 12, "ending": 4}

# Smoothing weight per feature. Line shape varies more across corpora than the meaning of a marker does.
_SMOOTHING_WEIGHTS = (0.003, 0.1, 0.1)
_SIBLING_WEIGHT = 0.1

# Only this many name-prefixed lines from the start of a transcript are checked for recurring names.
_MAX_EARLY_NAMES = 16

# Cross-part context: the transcript-level speaker summary, whether the preceding line is empty, and its state.
_SPEAKERS_SCHEMA = "STRUCT<names ARRAY<STRING>, early ARRAY<STRING>, markers BIGINT, has_user BOOLEAN, has_assistant BOOLEAN>"
_CONTEXT_SCHEMA = (
    f"STRUCT<speakers {_SPEAKERS_SCHEMA}, follows_empty BOOLEAN, state INT>"
)

# Turn delimiters of the canonical format (ChatML).
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# Candidate speaker markers: `<|im_start|>name`, `<|name|>`, `[name]` or `name:`, the last optionally as a Markdown
# heading, blockquote or bold text. A name is a single word or a numbered placeholder such as `Speaker 1`.
_GENERIC_SPEAKER_PATTERN = (
    r"(?i:speaker|person|participant)[ _]?(?:\d{1,2}|(?<=[ _])\p{L})"
)
_NAME_PATTERN = rf"(?:{_GENERIC_SPEAKER_PATTERN}\b|\p{{L}}[\p{{L}}\p{{N}}_]{{0,23}})"
_TOKEN_MARKER_PATTERN = (
    rf"\Q{TURN_START}\E{_NAME_PATTERN}(?=\s|$)|<\|{_NAME_PATTERN}\|>"
)
_MARKER_PATTERN = rf"^[ \t]*(?:{_TOKEN_MARKER_PATTERN}|\[{_NAME_PATTERN}\]:?|[#>*]{{0,6}} ?{_NAME_PATTERN}\*{{0,2}}:\*{{0,2}}(?=\s|$)) ?"
_TURN_END_PATTERN = rf"\Q{TURN_END}\E\s*\z"


@dataclass(frozen=True)
class TranscriptModel:
    """HMM log probabilities. The last ``transitions`` row is the initial distribution; ``emissions`` has a table per feature."""

    transitions: np.ndarray
    emissions: tuple[np.ndarray, ...]

    def decode(
        self,
        features: np.ndarray,
        offsets: np.ndarray,
        bounds: np.ndarray | None = None,
    ) -> np.ndarray:
        """Viterbi-decode a batch of transcripts, vectorized across the batch, and return one state per line.

        ``bounds`` optionally fixes each transcript's preceding state and final state; N_STATES means unconstrained.
        """
        entry_states, exit_states = (
            np.full((2, len(offsets) - 1), N_STATES) if bounds is None else bounds.T
        )
        scores, backpointers, is_first = self._forward(features, offsets, entry_states)
        states = scores.argmax(axis=1).astype(np.int32)
        line_idx = offsets[1:] - 1
        states[line_idx] = np.where(
            exit_states < N_STATES, exit_states, states[line_idx]
        )
        while len(line_idx := line_idx[~is_first[line_idx]] - 1):
            states[line_idx] = backpointers[line_idx + 1, states[line_idx + 1]]
        return states

    def crossings(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each part's matrix of best scores from every entry state (or none) to every final state."""
        final_scores = [
            self._forward(features, offsets, state)[0][offsets[1:] - 1]
            for state in range(N_STATES + 1)
        ]
        return np.stack(final_scores, axis=1)

    def _forward(
        self, features: np.ndarray, offsets: np.ndarray, entry_states: np.ndarray | int
    ) -> tuple[np.ndarray, ...]:
        scores = sum(
            table[codes]
            for table, codes in zip(self.emissions, features.T, strict=True)
        )
        is_first = np.zeros(len(features) + 1, bool)
        is_first[offsets] = True
        backpointers = np.zeros(scores.shape, np.int8)

        line_idx = offsets[:-1]
        scores[line_idx] += self.transitions[entry_states]
        while len(line_idx := line_idx[~is_first[line_idx + 1]] + 1):
            path_scores = scores[line_idx - 1, :, None] + self.transitions[:-1]
            backpointers[line_idx] = path_scores.argmax(axis=1)
            scores[line_idx] += path_scores.max(axis=1)
        return scores, backpointers, is_first


def fit_transcript_model(
    annotated_df: DataFrame, key: str | None = None
) -> TranscriptModel:
    """Fit the HMM from counts over ``turns ARRAY<STRUCT<role, raw>>``, where ``raw`` still includes the marker.

    Turns with an unknown role are ignored, and a null ``raw`` is treated as an empty line. Smoothing keeps
    the model well defined, though not useful, on empty input. If ``key`` names a column, rows with the same
    key form one transcript, ordered by the zero-based ``part`` column.
    """

    def get_turn_states(turn: Column) -> Column:
        start_state = (2 * (F.array_position(F.lit(list(ROLES)), turn.role) - 1)).cast(
            "int"
        )
        return F.transform(
            _split_lines(turn.raw),
            lambda _, index: start_state + (index > 0).cast("int"),
        )

    turns = F.filter("turns", lambda turn: turn.role.isin(*ROLES))
    lines = F.flatten(F.transform(turns, lambda turn: _split_lines(turn.raw)))
    states = F.flatten(F.transform(turns, get_turn_states))
    lines_df = annotated_df.select(
        *_position_columns(key), lines.alias("lines"), states.alias("state")
    )
    lines_df = _with_context(
        lines_df,
        _find_multipart_keys(annotated_df, key),
        F.try_element_at("state", F.lit(-1)),
    )
    # Safe to collect: state pairs and features have on the order of 10,000 combinations, regardless of input size.
    combination_counts = (
        _with_features(lines_df)
        .withColumnRenamed("features", "codes")
        .selectExpr(
            "*",
            f"slice(array_prepend(state, nvl(context.state, {N_STATES})), 1, size(state)) AS previous",
        )
        .selectExpr("inline(arrays_zip(previous, state, codes))")
        .groupBy("previous", "state", "codes")
        .count()
        .collect()
    )

    prev_state, state = np.indices((N_STATES + 1, N_STATES))
    transitions = ((state % 2 == 0) | (state // 2 == prev_state // 2)).astype(float)
    emissions = [
        np.zeros((cardinality, N_STATES))
        for cardinality in FEATURE_CARDINALITIES.values()
    ]
    # Prior with a pseudocount of one: a role's label starts its turn, and an unmarked line continues it.
    for role in range(len(ROLES)):
        emissions[0][4 * (role + 1) : 4 * (role + 2), 2 * role] = emissions[0][
            :4, 2 * role + 1
        ] = 0.25
    for prev_state, state, codes, count in combination_counts:
        transitions[prev_state, state] += count
        for table, code in zip(emissions, codes, strict=True):
            table[code, state] += count
    # Smooth transition counts between a role's two states so that turns of unusual length remain possible.
    transitions[:-1] += _SIBLING_WEIGHT * transitions[np.arange(N_STATES) ^ 1]
    with np.errstate(divide="ignore"):
        log_transitions = np.log(transitions / transitions.sum(axis=1, keepdims=True))
    return TranscriptModel(
        log_transitions, tuple(map(_smoothed_log_probs, emissions, _SMOOTHING_WEIGHTS))
    )


def format_transcripts(
    transcripts_df: DataFrame, model: TranscriptModel, key: str | None = None
) -> DataFrame:
    """Replace the ``transcript`` column with ``turns``, an array of ``(role, content)``, and their ``rendered`` text.

    A turn's content is its lines with the leading marker and surrounding whitespace removed; empty turns
    are dropped. A word before a colon is kept unless it is a role label or a speaker name, meaning a
    recurring name or the other participant in a dialogue without role labels. A null or blank transcript
    has no turns and renders as an empty string. Transcripts are never truncated. Ties between paths are
    broken in favor of lower-numbered states. Duplicate rows and other columns are preserved, except that
    existing ``turns`` and ``rendered`` columns are replaced. Empty input produces empty output.

    If ``key`` names a column, rows with the same key form one transcript, split at line boundaries and
    ordered by the zero-based ``part`` column. Each part produces one row, and a turn that spans a part
    boundary is split across both rows.
    """

    def viterbi(features: pa.Array, bounds: pa.Array) -> pa.Array:
        offsets = list_offsets(features)
        boundary_states = pc.list_flatten(bounds).to_numpy().reshape(-1, 2)
        return list_array(
            offsets,
            model.decode(_to_feature_matrix(features), offsets, boundary_states),
        )

    passthrough_cols = [
        name
        for name in transcripts_df.columns
        if name.lower() not in ("transcript", "turns", "rendered")
    ]
    row = F.struct(*map(identifier, passthrough_cols)).alias("row")
    multipart_keys_df = _find_multipart_keys(transcripts_df, key)
    lines_df = transcripts_df.select(
        row, *_position_columns(key), _split_lines(F.col("transcript")).alias("lines")
    )
    lines_df, bounds = _with_context(
        lines_df, multipart_keys_df, F.lit(N_STATES)
    ), F.lit([N_STATES, N_STATES])
    if multipart_keys_df is not None:
        bounds_df = _decode_boundary_states(
            _with_features(lines_df.join(multipart_keys_df, "key", "left_semi")), model
        )
        lines_df, bounds = lines_df.join(
            bounds_df, ["key", "part"], "left"
        ), F.coalesce("bounds", bounds)
    return (
        _with_features(lines_df)
        .select(
            "row",
            "lines",
            "speakers",
            F.arrow_udf(viterbi, "ARRAY<INT>")("features", bounds).alias("states"),
        )
        .select(
            "row.*",
            _build_turns(F.col("lines"), F.col("states"), F.col("speakers")).alias(
                "turns"
            ),
        )
        .withColumn("rendered", render_turns(F.col("turns")))
    )


def render_turns(turns: Column) -> Column:
    """Render an array of ``(role, content)`` as ChatML, escaping delimiters in the content to prevent turn injection."""

    def render(turn: Column) -> Column:
        content = F.regexp_replace(turn.content, r"<\|(im_start|im_end)\|>", "<| $1 |>")
        return F.concat(
            F.lit(TURN_START), turn.role, F.lit("\n"), content, F.lit(f"{TURN_END}\n")
        )

    return F.array_join(F.transform(turns, render), "")


def _position_columns(key: str | None) -> list[Column]:
    """Return the ``key`` and ``part`` columns if a key is given. Wrapping the key in a struct makes joins null-safe."""
    return (
        [F.struct(F.col(identifier(key)).alias("id")).alias("key"), F.col("part")]
        if key
        else []
    )


def _find_multipart_keys(
    transcripts_df: DataFrame, key: str | None
) -> DataFrame | None:
    """Return the distinct keys of multipart transcripts, or None if there are none."""
    if key is None:
        return None
    keys_df = materialize_large(
        transcripts_df.select(*_position_columns(key))
        .filter("part > 0")
        .select("key")
        .distinct()
    )
    return None if keys_df.isEmpty() else keys_df


def _with_context(
    lines_df: DataFrame, multipart_keys_df: DataFrame | None, last_state: Column
) -> DataFrame:
    """Add a ``context`` column with the cross-part context for each part. It is null for single-part transcripts."""
    if multipart_keys_df is None:
        return lines_df.withColumn("context", F.lit(None).cast(_CONTEXT_SCHEMA))
    part_summaries_df = materialize_large(
        lines_df.join(multipart_keys_df, "key", "left_semi")
        .withColumn(
            "speakers",
            let(F.transform("lines", _extract_speaker_label), _summarize_speakers),
        )
        .withColumns(
            {
                "ends_empty": F.try_element_at("lines", F.lit(-1)) == "",
                "last_state": last_state,
            }
        )
        .select("key", "part", "speakers", "ends_empty", "last_state")
    )
    part_window = Window.partitionBy("key").orderBy("part")
    preceding_window = part_window.rowsBetween(Window.unboundedPreceding, -1)
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("part", "speakers.names", "speakers.early"))
    )
    speakers_df = part_summaries_df.groupBy("key").agg(
        F.slice(F.array_distinct(F.flatten(sorted_parts.names)), 1, 2).alias("names"),
        F.slice(F.flatten(sorted_parts.early), 1, _MAX_EARLY_NAMES).alias("early"),
        F.sum("speakers.markers").alias("markers"),
        *(
            F.bool_or(f"speakers.{flag}").alias(flag)
            for flag in ("has_user", "has_assistant")
        ),
    )
    context = F.struct(
        F.struct(*speakers_df.drop("key").columns).alias("speakers"),
        F.last("ends_empty", ignorenulls=True)
        .over(preceding_window)
        .alias("follows_empty"),
        F.last("last_state", ignorenulls=True).over(preceding_window).alias("state"),
    )
    context_df = part_summaries_df.join(speakers_df, "key").select(
        "key", "part", context.alias("context")
    )
    return lines_df.join(materialize_large(context_df), ["key", "part"], "left")


def _decode_boundary_states(parts_df: DataFrame, model: TranscriptModel) -> DataFrame:
    """Return ``(key, part, bounds)``: each part's preceding state and final state on the transcript's best path."""

    @F.arrow_udf("ARRAY<DOUBLE>")
    def compute_score_matrices(features: pa.Array) -> pa.Array:
        matrices = model.crossings(_to_feature_matrix(features), list_offsets(features))
        return pa.array([matrix.ravel() for matrix in matrices], pa.list_(pa.float64()))

    def find_best_path(parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("part")
        matrices = (
            pc.list_flatten(parts["crossings"])
            .to_numpy()
            .reshape(-1, N_STATES + 1, N_STATES)
        )
        scores, backpointers = matrices[0, -1], []
        for matrix in matrices[1:]:
            path_scores = scores[:, None] + matrix[:-1]
            scores = path_scores.max(axis=0)
            backpointers.append(path_scores.argmax(axis=0))
        states = [scores.argmax()]
        for backpointer in reversed(backpointers):
            states.append(backpointer[states[-1]])
        bounds = pa.array(pairwise([N_STATES, *reversed(states)]), pa.list_(pa.int32()))
        return parts.select(["key", "part"]).append_column("bounds", bounds)

    schema = parts_df.selectExpr(
        "key", "part", "CAST(NULL AS ARRAY<INT>) AS bounds"
    ).schema.toNullable()
    scores_df = parts_df.select(
        "key", "part", compute_score_matrices("features").alias("crossings")
    )
    return materialize_large(
        scores_df.groupBy("key").applyInArrow(find_best_path, schema)
    )


def _with_features(lines_df: DataFrame) -> DataFrame:
    # A single-row generator keeps the feature lambdas out of the Python UDF call, where Spark cannot plan them.
    return lines_df.select(
        "*", F.inline(F.array(_extract_features(F.col("lines"), F.col("context"))))
    )


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return (
        pc.list_flatten(features, recursive=True)
        .to_numpy()
        .reshape(-1, len(FEATURE_CARDINALITIES))
    )


def _smoothed_log_probs(counts: np.ndarray, share: float) -> np.ndarray:
    """Return per-state log probabilities, interpolated with the marginal so that unseen values favor no state."""
    marginal = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + len(counts))
    conditional = np.where(
        counts.any(axis=0), counts / np.maximum(counts.sum(axis=0), 1), marginal
    )
    return np.log((1 - share) * conditional + share * marginal)


def _split_lines(text: Column) -> Column:
    return F.split(sanitize_text(text), r"\r?\n")


def _extract_speaker_label(line: Column) -> Column:
    return F.lower(
        F.regexp_extract(
            F.replace(F.regexp_extract(line, _MARKER_PATTERN, 0), F.lit(TURN_START)),
            _NAME_PATTERN,
            0,
        )
    )


def _summarize_speakers(labels: Column) -> Column:
    """Summarize speaker labels as a struct.

    ``names`` holds the first two distinct non-role labels, and ``early`` the earliest ones including duplicates.
    ``markers`` counts all markers; ``has_user`` and ``has_assistant`` flag whether those roles' labels appear.
    """
    names = F.filter(labels, lambda label: ~label.isin("", *_ALL_ROLE_LABELS))
    flags = {
        role: F.arrays_overlap(labels, F.lit(list(ROLE_LABELS[role])))
        for role in ("user", "assistant")
    }
    return F.struct(
        F.slice(F.array_distinct(names), 1, 2).alias("names"),
        F.slice(names, 1, _MAX_EARLY_NAMES).alias("early"),
        F.size(F.array_remove(labels, "")).alias("markers"),
        *(flag.alias(f"has_{role}") for role, flag in flags.items()),
    )


def _is_speaker_marker(line: Column, speakers: Column) -> Column:
    """Check whether a turn's first line starts with a speaker marker rather than content such as ``Error:``."""

    def is_recurring(name: Column) -> Column:
        return F.size(speakers.early) - F.size(F.array_remove(speakers.early, name)) > 1

    def is_speaker(label: Column) -> Column:
        is_dialogue = F.exists(speakers.names, is_recurring) | line.rlike(
            r"^[ \t]*\["
        ) & (F.size(speakers.names) == 2)
        return (
            label.isin(*_ALL_ROLE_LABELS)
            | label.rlike(f"^{_GENERIC_SPEAKER_PATTERN}$")
            | is_recurring(label) & ~(speakers.has_user & speakers.has_assistant)
            | F.array_contains(speakers.names, label)
            & is_dialogue
            & ~(speakers.has_user | speakers.has_assistant)
        )

    return let(_extract_speaker_label(line), is_speaker) | line.rlike(
        rf"^[ \t]*(?:{_TOKEN_MARKER_PATTERN})"
    )


def _extract_features(lines: Column, context: Column) -> Column:
    """Return a struct of the ``speakers`` summary and per-line ``features``, in FEATURE_CARDINALITIES order.

    A marker is classified as no speaker, a role, the first or second named speaker, or any other name. If
    both user and assistant labels appear, other names count as no speaker. The meaning of a missing marker
    depends on whether the previous line is empty and whether the transcript uses markers at all, so all three
    are combined into one code. Length and ending exclude the marker so that they generalize to new formats.
    """

    def build_features(lines: Column, labels: Column, speakers: Column) -> Column:
        names = speakers.names
        has_markers = speakers.markers > 1

        def encode_line(line: Column, index: Column) -> Column:
            label = labels[index]
            has_no_speaker = (
                label == ""
            ) | speakers.has_user & speakers.has_assistant & ~label.isin(
                *_ALL_ROLE_LABELS
            )
            speaker_conditions = [
                has_no_speaker,
                *(label.isin(*role_labels) for role_labels in ROLE_LABELS.values()),
            ]
            speaker_conditions += [label == F.get(names, 0), label == F.get(names, 1)]
            follows_empty = F.coalesce(
                F.get(lines, index - 1) == "", context.follows_empty, F.lit(True)
            )
            marker = (
                4 * _first_true_index(speaker_conditions)
                + 2 * has_markers.cast("int")
                + follows_empty.cast("int")
            )
            return F.array_prepend(
                let(
                    F.regexp_replace(
                        line, f"{_MARKER_PATTERN}|{_TURN_END_PATTERN}", ""
                    ),
                    _shape_features,
                ),
                marker,
            )

        return F.struct(
            speakers.alias("speakers"),
            F.transform(lines, encode_line).alias("features"),
        )

    def build_from_labels(lines: Column, labels: Column) -> Column:
        speakers = F.coalesce(context.speakers, _summarize_speakers(labels))
        return let(
            speakers,
            lambda bound_speakers: build_features(lines, labels, bound_speakers),
        )

    return let(
        lines,
        lambda bound_lines: let(
            F.transform(bound_lines, _extract_speaker_label),
            lambda labels: build_from_labels(bound_lines, labels),
        ),
    )


def _shape_features(content: Column) -> Column:
    length_bucket = F.least(
        F.ceil(F.log2(F.length(content) + 1)).cast("int"),
        F.lit(FEATURE_CARDINALITIES["length"] - 1),
    )
    return F.array(
        length_bucket, _first_true_index([content.endswith(suffix) for suffix in ".?:"])
    )


def _first_true_index(conditions: list[Column]) -> Column:
    """Return the index of the first true condition, or ``len(conditions)`` if none is true."""
    return F.coalesce(
        *(F.when(condition, index) for index, condition in enumerate(conditions)),
        F.lit(len(conditions)),
    )


def _build_turns(lines: Column, states: Column, speakers: Column) -> Column:
    def split_into_turns(turn_starts: Column) -> Column:
        def build_turn(start: Column, turn_index: Column) -> Column:
            stop = F.coalesce(F.get(turn_starts, turn_index + 1), F.size(lines))
            text = F.regexp_replace(
                F.array_join(F.slice(lines, start + 1, stop - start), "\n"),
                _TURN_END_PATTERN,
                "",
            )
            has_marker = (states[start] % 2 == 0) & _is_speaker_marker(
                lines[start], speakers
            )
            content = F.when(
                has_marker, F.regexp_replace(text, _MARKER_PATTERN, "")
            ).otherwise(text)
            role = F.lit(list(ROLES))[F.shiftright(states[start], 1)]
            return F.struct(
                role.alias("role"), F.btrim(content, F.lit(" \t\r\n")).alias("content")
            )

        return F.filter(
            F.transform(turn_starts, build_turn), lambda turn: turn.content != ""
        )

    # Always start a turn at index 0, because a later part may begin mid-turn.
    turn_starts = F.transform(
        states, lambda state, index: F.when((state % 2 == 0) | (index == 0), index)
    )
    return let(F.array_compact(turn_starts), split_into_turns)
