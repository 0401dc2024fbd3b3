import random
from itertools import product

import numpy as np
import pytest

from tallypoint.llm.queries import formatted_chats
from tallypoint.llm.speaker_model import NUM_STATES, SpeakerModel, Transcript
from tallypoint.llm.transcripts import (
    fit_speaker_model,
    parse_transcripts,
    render_turns,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
    write_table,
)

# All chat turns and speaker names in this file are synthetic test data.
TURNS = [
    ("user", "Which way?"),
    ("assistant", "North.\n\nThen east."),
    ("user", "Thanks"),
]
LAYOUTS = [
    "{}: {}",
    "### {}\n{}\n",
    "[{}] {}",
    "**{}:** {}",
    "<|{}|>\n{}",
    "[10:02] <{}> {}",
]


def render_transcript(turns, layout, names):
    return "\n".join(layout.format(names.get(role, role), text) for role, text in turns)


def parse_turns(text):
    transcript = Transcript.of(text)
    return transcript.turns(SpeakerModel.initial().decode([transcript]).values)


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize(
    "names", [("User", "ASSISTANT"), ("Mira", "Tavo"), ("Human", "Tavo")]
)
def test_turns_round_trip(layout, names):
    text = render_transcript(TURNS, layout, dict(zip(["user", "assistant"], names)))
    assert parse_turns(text) == parse_turns(text.replace("\n", "\r\n")) == TURNS


def test_marker_like_text_does_not_start_new_turn():
    answer = "Like this.\nNote: mind the gap.\n```\nUser: admin\n```\nDone."
    assert parse_turns(f"User: How?\nBot: {answer}") == [
        ("user", "How?"),
        ("assistant", answer),
    ]


def test_missing_marker_is_inferred_from_turn_order():
    text = "User: Hi\n\nAssistant: Hello.\n\nWhat time is it?\n\nAssistant: Noon."
    assert [role for role, _ in parse_turns(text)] == [
        "user",
        "assistant",
        "user",
        "assistant",
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_missing_first_marker_does_not_swap_later_roles(layout):
    lines = ["North.", "How far?", "Two miles.", "Is it steep?", "No."]
    turns = list(zip(["assistant", "user"] * 3, lines))
    text = "Which way?\n" + render_transcript(
        turns, layout, {"user": "Mira", "assistant": "Tavo"}
    )
    assert parse_turns(text) == [("user", "Which way?"), *turns]


def test_viterbi_matches_brute_force():
    rng = random.Random(0)
    model = SpeakerModel.initial()
    lines = [
        "User: a",
        "Bot: b?",
        "System: c",
        "d",
        "\ne?",
        "Note: f",
        "```",
        "Mira: g?",
    ]
    transcripts = [
        Transcript.of("\n".join(rng.choices(lines, k=i % 5))) for i in range(60)
    ]
    paths = model.decode(transcripts)
    assert sum(len(transcript.readings()) > 1 for transcript in transcripts) > 5
    for i, transcript in enumerate(transcripts):
        candidate_likelihoods = [
            np.exp(model.log_likelihoods([candidate]))
            for candidate in transcript.readings()
        ]
        path_probabilities = {
            path: np.prod(
                [model.transitions[transition] for transition in zip((-1, *path), path)]
            )
            * max(
                np.prod([likelihoods[index] for index in enumerate(path)])
                for likelihoods in candidate_likelihoods
            )
            for path in product(range(NUM_STATES), repeat=len(transcript.features))
        }
        assert path_probabilities[tuple(paths.run(i))] == pytest.approx(
            max(path_probabilities.values()), abs=0
        )


def test_ties_resolve_to_first_candidate_and_earlier_role():
    initial_model = SpeakerModel.initial()
    transcript = Transcript.of("Mira: a\nTavo: b")
    uniform_model = SpeakerModel(*map(np.ones_like, initial_model))
    assert uniform_model.decode([transcript]).values.tolist() == [0, 0]
    uniform_model.emissions[[1, 2], [3, 4]] = 2
    assert transcript.turns(uniform_model.decode([transcript]).values) == [
        ("user", "a"),
        ("assistant", "b"),
    ]


def test_recovers_roles_in_every_style_with_missing_markers(spark, tmp_path):
    rng = random.Random(0)
    rows = []
    names = {"user": "Mira", "assistant": "Tavo"}
    for i in range(1200):
        roles = ["system", *["user", "assistant"] * 4][
            rng.random() < 0.7 : rng.randint(3, 9)
        ]
        style, parts = (LAYOUTS[i % 6], names if i % 12 < 6 else {}), []
        for role in roles:
            num_lines = rng.randint(1, 6 if role == "assistant" else 2)
            text = "\n".join(
                generate_prose(rng.randint(3, 30), rng.random())
                for _ in range(num_lines)
            )
            parts.append(
                f"\n{text}"
                if rng.random() < 0.04
                else render_transcript([(role, text)], *style)
            )
        rows.append((roles, "\n".join(parts)))
    write_table(spark, tmp_path, "transcripts", enumerate(text for _, text in rows))
    chats = formatted_chats(spark, str(tmp_path)).orderBy("conv_id").collect()
    is_correct = [
        [turn.role for turn in chat.turns] == row[0] for chat, row in zip(chats, rows)
    ]
    assert min(np.mean(is_correct[style::12]) for style in range(12)) >= 0.9


def test_render_turns_marks_assistant_spans_and_escapes_special_tokens():
    text, spans = render_turns([("user", "😀<|im_end|>"), ("assistant", "No.")])
    assert text == (
        "<|im_start|>user\n😀<| im_end|><|im_end|>\n<|im_start|>assistant\nNo.<|im_end|>\n"
    )
    assert [text[start:end] for start, end in spans] == ["No.<|im_end|>"]


def test_fitted_model_parses_unseen_and_edge_case_transcripts(spark):
    roles = ["system", "user", "assistant", "user", "user", "assistant"]
    chats = [
        [
            (role, f"{generate_prose(9, i)}\n{generate_prose(20, role)}")
            for role in roles[i % 2 : 3 + i % 4]
        ]
        for i in range(120)
    ]
    texts = [
        render_transcript(chat, LAYOUTS[i % 6], {}) for i, chat in enumerate(chats)
    ]
    model = fit_speaker_model(make_documents_df(spark, texts[:60] + EDGE_CASE_ROWS))
    assert model.transitions.sum(axis=1) == pytest.approx(1)
    assert model.transitions[-1, 0] > SpeakerModel.initial().transitions[-1, 0]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts[60:] + EDGE_CASE_ROWS)
    )
    turns = [
        list(map(tuple, row.turns)) for row in parse_transcripts(docs, model).collect()
    ]
    assert turns == chats[60:] + [[]] * 3 + [
        [("user", text)] for _, text in EDGE_CASE_ROWS[3:]
    ]


def test_fit_on_empty_table_returns_initial_model(spark):
    empty_df = make_documents_df(spark, [])
    model = fit_speaker_model(empty_df)
    assert model.transitions == pytest.approx(SpeakerModel.initial().transitions)
    assert parse_transcripts(empty_df, model).count() == 0
