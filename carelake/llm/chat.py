"""Conversations as training text: marked turns, reversible escapes and a loss mask over the assistant's words."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.hashing import binary_array, spread, utf8
from carelake.llm.packing import bounded

START, END = b"<|im_start|>", b"<|im_end|>\n"
LEARNED_ROLE = "assistant"
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*)<\|im_end\|>\n", re.DOTALL)


def escape(texts: pa.Array) -> pa.Array:
    """Texts in which no ``<|`` is left: each gets a backslash between, one more where there are some already."""
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\\\1|")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def assemble(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[pa.Array, np.ndarray]:
    """Join the n-th entries of all parts (bytes and offsets) into one row each, in one buffer made beforehand.

    Also returns where each part begins within its row.
    """
    size = np.stack([np.diff(offsets) for _, offsets in parts], axis=1)
    end = np.cumsum(size.ravel()).reshape(size.shape)
    begin = end - size
    buffer = np.empty(int(size.sum()), np.uint8)
    for k, (data, _) in enumerate(parts):
        buffer[spread(begin[:, k], size[:, k])] = data
    return binary_array(buffer, np.append(0, end[:, -1])), begin - begin[:, :1]


def _constant(text: bytes, n: int) -> tuple[np.ndarray, np.ndarray]:
    return np.tile(np.frombuffer(text, np.uint8), n), np.arange(n + 1) * len(text)


def _format(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches, "text"):
        n = batch.num_rows
        # A role is one line: its own line breaks and backslashes are written with a backslash.
        role = pc.replace_substring(pc.replace_substring(pc.fill_null(batch["role"], ""), "\\", "\\\\"), "\n", "\\n")
        text = escape(pc.fill_null(batch["text"], ""))
        rows, begin = assemble([_constant(START, n), utf8(escape(role)), _constant(b"\n", n), utf8(text), _constant(END, n)])
        learned = pc.equal(pc.fill_null(batch["role"], ""), LEARNED_ROLE).to_numpy(zero_copy_only=False)
        yield pa.record_batch({
            "conv_id": batch["conv_id"], "turn": batch["turn"], "formatted": rows.cast(pa.binary()).cast(pa.string()),
            "loss_from": np.where(learned, begin[:, 3], 0), "loss_to": np.where(learned, begin[:, 4], 0),
        })


def format_turns(turns: DataFrame) -> DataFrame:
    """Every turn (conv_id, turn, role, text) as training text, in order within its conversation.

    ``formatted`` is the turn between its marks; a conversation is its turns' texts one after another.
    ``loss_from`` and ``loss_to`` bound the bytes of it that a model learns to write: an assistant's text.
    A null role or text is empty; rows with equal turn numbers follow by role and text, copies included; a null
    turn comes first; a null conv_id is one conversation. Turns stay rows, so a conversation may have any number.
    """
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(_format, "conv_id long, turn long, formatted string, loss_from long, loss_to long")


def parse(formatted: str, loss: tuple[int, int]) -> tuple[str, str, str]:
    """Role, text and learned text of a formatted turn."""
    found = _TURN.fullmatch(formatted)
    if not found:
        raise ValueError("not a formatted turn")
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(found[1]))
    return role, unescape(found[2]), unescape(formatted.encode()[slice(*loss)].decode())


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    schema = pa.schema([(x, pa.string() if "sha" in x else pa.int64()) for x in names])
    now: list | None = None

    def row(x: list) -> dict:
        return dict(zip(names, [*x[:2], x[2].hexdigest(), x[3], x[4].hexdigest(), x[5]], strict=True))

    for batch in batches:
        done = []
        for conv, formatted, *loss in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "loss_from", "loss_to")), strict=True):
            if now is None or now[0] != conv:
                done += [row(now)] if now else []
                now = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            role, text, learned = parse(formatted, tuple(loss))
            now[1] += 1
            now[2].update(f"{role}\n{text}\n".encode())
            now[3] += len(learned)
            now[4].update(learned.encode())
            now[5] += len(formatted)
        yield pa.RecordBatch.from_pylist(done, schema)
    if now:
        yield pa.RecordBatch.from_pylist([row(now)], schema)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation of ``format_turns``'s result, what is read back from it: number of turns, digest of roles
    and texts, length and digest of the learned text, and length of the whole. Turns are read one by one."""
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.mapInArrow(_digest, schema)
