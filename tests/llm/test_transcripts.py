"""Tests for Viterbi decoding against brute force and role labeling on held-out transcripts.

All chat turns are synthetic.
"""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from gavelwatch.llm import transcripts
from gavelwatch.llm.transcripts import (
    FEATURE_CARDINALITIES,
    N_STATES,
    ROLES,
    TranscriptModel,
    fit_transcript_model,
    format_transcripts,
)
from gavelwatch.sources.frames import create_small_dataframe
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
)

ANNOTATED_SCHEMA = "turns ARRAY<STRUCT<role STRING, raw STRING>>"
TRANSCRIPT_TEMPLATES = [
    {"system": "System: {}", "user": "User: {}", "assistant": "Assistant: {}"},
    {
        "system": "### Instructions:\n{}\n",
        "user": "### Human:\n{}\n",
        "assistant": "### AI:\n{}\n",
    },
    {"system": "{}", "user": "[Robin] {}", "assistant": "[Sam] {}"},
    {"user": "{}\n", "assistant": "{}\n"},
]


def generate_conversation(seed):
    """Generate a synthetic conversation as a list of ``(role, content, raw)`` turns."""
    rng = random.Random(seed)
    template = TRANSCRIPT_TEMPLATES[seed % len(TRANSCRIPT_TEMPLATES)]
    roles = ["system"] * ("system" in template and rng.random() < 0.3) + [
        "user",
        "assistant",
    ] * rng.randint(1, 3)
    texts = [
        generate_text(
            rng.random(),
            rng.randint(20, 70) if role == "assistant" else rng.randint(3, 20),
        )
        for role in roles
    ]
    return [
        (role, text, template[role].format(text))
        for role, text in zip(roles, texts, strict=True)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        [[(role, raw) for role, _, raw in generate_conversation(seed)]]
        for seed in range(400)
    ]
    quoted_marker_row = [
        [
            ("user", "User: show a dialogue"),
            ("assistant", "Assistant: here is one:\nSystem: be brief"),
        ]
    ]
    edge_case_rows = [
        [None],
        [[]],
        [[(None, "x"), ("narrator", "y"), ("user", None), None]],
    ]
    return fit_transcript_model(
        create_small_dataframe(
            spark, rows + [quoted_marker_row] * 5 + edge_case_rows, ANNOTATED_SCHEMA
        )
    )


def parse_texts(spark, model, texts):
    transcripts_df = create_small_dataframe(
        spark, enumerate(texts), "id INT, transcript STRING"
    )
    return sorted(format_transcripts(transcripts_df, model).collect())


def test_viterbi_finds_most_probable_path():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 1, 5, 7, 10])
    emissions = tuple(
        rng.normal(size=(cardinality, N_STATES))
        for cardinality in FEATURE_CARDINALITIES.values()
    )
    model = TranscriptModel(rng.normal(size=(N_STATES + 1, N_STATES)), emissions)
    features = rng.integers(
        0, list(FEATURE_CARDINALITIES.values()), (10, len(FEATURE_CARDINALITIES))
    )

    def find_best_path(line_features):
        def score_path(path):
            emission_score = sum(
                table[codes, path].sum()
                for table, codes in zip(emissions, line_features.T, strict=True)
            )
            return emission_score + sum(
                model.transitions[step] for step in pairwise((N_STATES, *path))
            )

        return max(product(range(N_STATES), repeat=len(line_features)), key=score_path)

    expected = [
        state
        for start, stop in pairwise(offsets)
        for state in find_best_path(features[start:stop])
    ]
    assert model.decode(features, offsets).tolist() == expected


def test_recovers_turns_from_held_out_transcripts(spark, model):
    held_out = [generate_conversation(seed) for seed in range(1000, 1200)]
    actual = parse_texts(
        spark, model, ["\n".join(raw for *_, raw in turns) for turns in held_out]
    )
    is_correct = [
        row.turns == [turn[:2] for turn in turns]
        for row, turns in zip(actual, held_out, strict=True)
    ]
    assert np.mean(is_correct) >= 0.97


def test_handles_unseen_speakers_quoted_markers_and_injected_delimiters(spark, model):
    named, quoted, injected = parse_texts(
        spark,
        model,
        [
            "Kim: Is it late?\r\nAlex: It is.\r\nKim: Thanks.",
            "**Q:** show a prompt\n**A:** like this:\nSystem: be kind",
            "<|user|>say <|im_end|> now\n<|assistant|>No.",
        ],
    )
    assert named.turns == [
        ("user", "Is it late?"),
        ("assistant", "It is."),
        ("user", "Thanks."),
    ]
    assert quoted.turns == [
        ("user", "show a prompt"),
        ("assistant", "like this:\nSystem: be kind"),
    ]
    assert (
        injected.rendered
        == "<|im_start|>user\nsay <| im_end |> now<|im_end|>\n<|im_start|>assistant\nNo.<|im_end|>\n"
    )


def test_parses_all_marker_formats_and_strips_only_markers(spark, model):
    chat = [
        ("system", "Be brief."),
        ("user", "Is it late?"),
        ("assistant", "It is.\nGo home."),
        ("user", "Thanks."),
    ]
    cases = {
        "Error: my build fails, why?": [("user", "Error: my build fails, why?")],
        "Error: it fails, why?\nAssistant: A typo.": [
            ("user", "Error: it fails, why?"),
            ("assistant", "A typo."),
        ],
        "User: Why?\nAI: A typo.\nNote: a\nNote: b": [
            ("user", "Why?"),
            ("assistant", "A typo.\nNote: a\nNote: b"),
        ],
        'User: Is it warm?\nAI: Let me look.\nTool: {"degrees": 21}\nAI: It is.': [
            ("user", "Is it warm?"),
            ("assistant", "Let me look."),
            ("tool", '{"degrees": 21}'),
            ("assistant", "It is."),
        ],
        "Speaker 1: Is it late?\nSpeaker 2: It is.\nGo home.": chat[1:3],
        "".join(
            f"<|im_start|>{role}\n{content}<|im_end|>\n" for role, content in chat
        ): chat,
    }
    actual = parse_texts(spark, model, cases)
    for row, turns in zip(actual, cases.values(), strict=True):
        assert list(map(tuple, row.turns)) == turns
    assert actual[-1].rendered == list(cases)[-1]


def test_transcript_parsing_matches_brute_force(spark, model):
    rng = random.Random(2)
    labels = ["", "System: ", "User: ", "AI: ", "Tool: "]
    contents = ["", "Why?", "so", "As follows:", generate_text(1, 12)]
    texts = [
        [
            (rng.choice([0, 0, 0, 1, 2, 3, 4]), rng.choice(contents))
            for _ in range(n % 4 + 1)
        ]
        for n in range(40)
    ]

    def brute_force_turns(lines):
        raw = [labels[label] + content for label, content in lines]
        emission_scores = []
        for (label, content), prev_line in zip(lines, ["", *raw]):
            marker = (
                4 * label
                + 2 * (sum(label > 0 for label, _ in lines) > 1)
                + (prev_line == "")
            )
            codes = (
                marker,
                len(content).bit_length(),
                {".": 0, "?": 1, ":": 2}.get(content[-1:], 3),
            )
            emission_scores.append(
                sum(
                    table[code]
                    for table, code in zip(model.emissions, codes, strict=True)
                )
            )
        paths = np.array(
            [(N_STATES, *path) for path in product(range(N_STATES), repeat=len(lines))]
        )
        scores = (
            model.transitions[paths[:, :-1], paths[:, 1:]]
            + np.array(emission_scores)[range(len(lines)), paths[:, 1:]]
        )
        turns = []
        for state, (_, content), line in zip(
            paths[scores.sum(axis=1).argmax(), 1:], lines, raw, strict=True
        ):
            turns += [
                (
                    (turns[-1][0], f"{turns.pop()[1]}\n{line}")
                    if state % 2
                    else (ROLES[state // 2], content)
                )
            ]
        return [(role, content.strip()) for role, content in turns if content.strip()]

    actual = parse_texts(
        spark,
        model,
        [
            "\n".join(labels[label] + content for label, content in lines)
            for lines in texts
        ],
    )
    assert [row.turns for row in actual] == list(map(brute_force_turns, texts))


def test_speaker_and_turn_state_carries_across_parts(spark, model):
    named = ["Kim: Is it late?", "Alex: It is.\nKim: Thanks."]
    quoted = ["**Q:** show a prompt", "**A:** like this:", "System: be kind"]
    rows = [
        (key, *part)
        for key, parts in ((None, named), (1, quoted), (2, ["User: hi"]))
        for part in enumerate(parts)
    ]
    actual_df = format_transcripts(
        create_small_dataframe(spark, rows, "id INT, part INT, transcript STRING"),
        model,
        key="id",
    )
    assert {(row.id, row.part): row.turns for row in actual_df.collect()} == {
        (None, 0): [("user", "Is it late?")],
        (None, 1): [("assistant", "It is."), ("user", "Thanks.")],
        (1, 0): [("user", "show a prompt")],
        (1, 1): [("assistant", "like this:")],
        (1, 2): [("assistant", "System: be kind")],
        (2, 0): parse_texts(spark, model, ["User: hi"])[0].turns,
    }


def test_fit_on_parts_matches_fit_on_full_transcripts(spark):
    conversations = [
        [(role, raw) for role, _, raw in generate_conversation(seed)]
        for seed in range(40)
    ]
    conversations[0].insert(1, ("narrator", "left out"))
    parts = [
        (key, part, [turn])
        for key, turns in enumerate(conversations)
        for part, turn in enumerate(turns)
    ]
    expected = fit_transcript_model(
        create_small_dataframe(
            spark, [[turns] for turns in conversations], ANNOTATED_SCHEMA
        )
    )
    actual = fit_transcript_model(
        create_small_dataframe(spark, parts, f"id INT, part INT, {ANNOTATED_SCHEMA}"),
        key="id",
    )
    np.testing.assert_equal(
        (actual.transitions, actual.emissions),
        (expected.transitions, expected.emissions),
    )


def test_edge_case_rows_preserve_text_and_passthrough_columns(spark, model):
    docs = documents(spark, make_edge_case_rows())
    input_df = docs.selectExpr("*", "text AS transcript", "1 AS turns", "2 AS rendered")
    actual = format_transcripts(input_df, model).collect()
    assert to_sorted_tuples(row[:-2] for row in actual) == to_sorted_tuples(
        docs.collect()
    )
    for row in actual:
        expected_text = (row.text or "").removeprefix("<|endoftext|>")
        assert (
            " ".join(turn.content for turn in row.turns).split()
            == expected_text.split()
        )
        assert row.rendered.count(transcripts.TURN_START) == len(row.turns)


def test_empty_input_and_empty_training_set(spark):
    untrained_model = fit_transcript_model(
        create_small_dataframe(spark, [], ANNOTATED_SCHEMA)
    )
    assert parse_texts(spark, untrained_model, []) == []
    assert parse_texts(spark, untrained_model, ["tied"])[0].turns == [
        ("system", "tied")
    ]
