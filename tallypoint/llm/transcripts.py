"""Parse raw chat transcripts into turns with roles, and render them as ChatML."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallypoint.arguments import require_integer
from tallypoint.llm.frames import (
    SLICE_BYTES,
    apply_text_udf,
    slice_text_batches,
    with_struct_fields,
)
from tallypoint.llm.speaker_model import SpeakerModel, Transcript

# The ChatML delimiters of a turn.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_PARSED_SCHEMA = (
    "struct<turns: array<struct<role: string, text: string>>, rendered: string,"
    " assistant_spans: array<struct<start: bigint, end: bigint>>>"
)
_PARSED_ARROW_TYPE = pa.struct(
    {
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "rendered": pa.string(),
        "assistant_spans": pa.list_(
            pa.struct({"start": pa.int64(), "end": pa.int64()})
        ),
    }
)


def format_chats(transcripts: DataFrame) -> DataFrame:
    """Fit a speaker model on ``transcripts``, then apply it with ``parse_transcripts``."""
    return parse_transcripts(transcripts, fit_speaker_model(transcripts))


def fit_speaker_model(transcripts: DataFrame, iterations: int = 2) -> SpeakerModel:
    """Adapt the initial model to the ``text`` of all transcripts by Viterbi training.

    Unsupervised: each iteration decodes all transcripts and re-estimates from the best paths.
    """
    require_integer("iterations", iterations, 0)
    model = SpeakerModel.initial()
    for _ in range(iterations):
        model = SpeakerModel.from_counts(_collect_viterbi_counts(transcripts, model))
    return model


def parse_transcripts(transcripts: DataFrame, model: SpeakerModel) -> DataFrame:
    """Parse ``text`` and add the ``turns``, ``rendered`` and ``assistant_spans`` columns.

    Null or blank texts have no turns and render as empty strings; long texts are not truncated.
    Ties prefer the first speaker name as the user, then the earlier entry in ``ROLES``. Duplicate
    rows get identical results, and no shuffle is needed. Existing columns with the same names are
    replaced.
    """

    def parse_batch(texts: pa.Array) -> pa.Array:
        featurized = [Transcript.of(text) for text in texts.to_pylist()]
        paths = model.decode(featurized)
        parsed_turns = (
            transcript.turns(paths.run(index))
            for index, transcript in enumerate(featurized)
        )
        return pa.array(
            [(turns, *render_turns(turns)) for turns in parsed_turns],
            _PARSED_ARROW_TYPE,
        )

    return with_struct_fields(
        transcripts, apply_text_udf(parse_batch, _PARSED_SCHEMA, SLICE_BYTES // 4)
    )


def render_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """Return ChatML text and the code point spans to train on: assistant texts plus ``TURN_END``.

    Delimiters inside a text are escaped with a space to prevent turn injection.
    """
    parts, spans, offset = [], [], 0
    for role, text in turns:
        header = f"{TURN_START}{role}\n"
        body = text.replace("<|im_", "<| im_") + TURN_END
        start = offset + len(header)
        offset = offset + len(header) + len(body) + 1
        if role == "assistant":
            spans.append((start, start + len(body)))
        parts += [header, body, "\n"]
    return "".join(parts), spans


def _collect_viterbi_counts(transcripts: DataFrame, model: SpeakerModel) -> np.ndarray:
    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, SLICE_BYTES // 4):
            counts = model.counts(
                [Transcript.of(text) for text in batch["text"].to_pylist()]
            )
            yield pa.record_batch({"cell": np.arange(len(counts)), "n": counts})

    texts = transcripts.select(col("text").cast("string"))
    partial_counts = texts.mapInArrow(compute_partial_counts, "cell bigint, n bigint")
    totals = model.counts([])
    for cell, count in partial_counts.groupBy("cell").sum("n").collect():
        totals[cell] = count
    return totals
