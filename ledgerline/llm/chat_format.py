"""Conversations as training text with a loss mask over the assistant's words.

A conversation is rendered whole and encoded once, with the place of each token in
the text.  The tokens under the mask are found by binary search for the assistant's
turns among these places.  Each turn reads ``role`` MARK ``text`` MARK newline.  MARK
is a token of its own, so no token reaches over the edge of a text, and texts are
escaped so that they cannot hold it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import MARK, encode, encoding, tokenizer_path

FORMATTED = "conv_id long, text string, input_ids array<int>, loss_mask array<boolean>"


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def render(turns: list[tuple[str, str]], speaker: str) -> tuple[str, list[tuple[int, int]]]:
    """The text of a conversation and where the speaker's texts lie in it, in bytes."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = escape(role) + MARK, escape(text)
        start = at + len(head.encode())
        at = start + len(body.encode())
        if role == speaker:
            spans.append((start, at))
        parts += [head, body, MARK, "\n"]
        at += len(MARK) + 1
    return "".join(parts), spans


def parse(text: str) -> list[tuple[str, str]]:
    """The turns of a rendered conversation."""
    parts = text.split(MARK)
    return [(unescape(parts[i][1:] if i else parts[i]), unescape(parts[i + 1])) for i in range(0, len(parts) - 1, 2)]


def loss_mask(ends: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens lie in a span, from where each token ends; both are in order."""
    mask = np.zeros(len(ends), bool)
    if spans:
        # Spans end where a token does, and start where the one before does.
        for a, b in np.searchsorted(ends, np.array(spans), side="right").tolist():
            mask[a:b] = True
    return mask


def _format(speaker: str, folder: str | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(tokenizer_path(folder))
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                done = [render([(t["role"], t["text"]) for t in turns], speaker) for turns in batch.column("turns").to_pylist()]
                codes = [encode(text, coder) for text, _ in done]
                masks = [loss_mask(np.cumsum(coder.sizes[ids]), spans) for ids, (_, spans) in zip(codes, done, strict=True)]
                offsets = pa.array(np.cumsum([0, *map(len, codes)]), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x), kind)) for x, kind in ((codes, pa.int32()), (masks, pa.bool_()))]
                yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array([text for text, _ in done], pa.string()), *lists], names=["conv_id", "text", "input_ids", "loss_mask"])

    return run


def format_conversations(conversations: DataFrame, speaker: str = "assistant", tokenizers: str | None = None) -> DataFrame:
    """One row per conversation: conv_id, text, input_ids, loss_mask.

    Takes conv_id, turn, role and text.  Turns go by number (null first), then role,
    then text; repeated rows are repeated turns.  A null role or text is empty; rows
    without a conv_id are left out.  A conversation is one training text, so it is
    put together in one task, however long.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return whole.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")).mapInArrow(_format(speaker, tokenizers), FORMATTED)


def read_masked(ids: np.ndarray, mask: np.ndarray, folder: str | None = None) -> str:
    """The text under the mask, decoded from the token ids."""
    chosen = np.asarray(ids, np.int64)[np.asarray(mask, bool)].tolist()
    return unescape(encoding(tokenizer_path(folder)).ranks.decode(chosen))
