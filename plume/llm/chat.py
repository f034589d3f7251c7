"""Chat transcripts from event logs, rendered for training.

A log holds the events of conversations: messages that are opened, extended by streamed pieces, edited
or regenerated. Sorted by sequence number, they fold into the final messages, which are rendered with a
template. Control strings inside texts are escaped so that they can be restored, and a loss mask
covers the assistant's texts.

Partitions are sorted and read as a stream, and messages leave as soon as they are complete. So memory is
bounded by the messages in the making, however long a conversation is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"

# A control string, with any number of backslashes after its first character: <|...|>, <s>, </s>,
# <<SYS>>, <</SYS>>, [INST] and [/INST].
_CONTROL = re.compile(r"(<)(\\*)(\|[A-Za-z0-9_]*\|>|/?s>|</?SYS>>)|(\[)(\\*)(/?INST\])")
_RENDERED = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*)<\|im_end\|>\n", re.DOTALL)

MESSAGES = "conv_id long, position long, formatted string, loss_start long, loss_end long"


def escape(text: str) -> str:
    """The text with one more backslash in every control string, so that none is left intact."""
    return _CONTROL.sub(lambda m: f"{m[1] or m[4]}\\{m[2] or m[5] or ''}{m[3] or m[6]}", text)


def unescape(text: str) -> str:
    """The text that `escape` was given."""
    return _CONTROL.sub(lambda m: f"{m[1] or m[4]}{(m[2] or m[5] or '')[1:]}{m[3] or m[6]}", text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """A message in the template, and the range of its text under the loss mask (empty unless the
    assistant speaks)."""
    head = f"{START}{escape(role)}{MIDDLE}"
    body = escape(text)
    learned = len(body) if role == "assistant" else 0
    return f"{head}{body}{END}", len(head), len(head) + learned


def parse(formatted: str) -> tuple[str, str]:
    """Role and text of a rendered message."""
    found = _RENDERED.fullmatch(formatted)
    return unescape(found[1]), unescape(found[2])


def format_conversations(events: DataFrame) -> DataFrame:
    """Rendered final messages of every conversation, in order.

    `events` holds (conv_id, seq, message, event, role, text). `event` is `open` (a message begins with
    this text), `delta` (text is appended), `edit` (text replaces the message's) or `regenerate`
    (the text so far is discarded, and deltas start anew). Messages keep the order in which they were
    opened. Events of one seq are taken by message, event, role and text. A null text is empty, a null
    role too, and events for a message that was never opened open it.

    Returns (conv_id, position, formatted, loss_start, loss_end), the last two being the part under the
    loss mask.
    """
    by_message = Window.partitionBy("conv_id", "message")
    ordered = (
        events.select("conv_id", "seq", "message", "event", "role", "text")
        .withColumn("opened", F.min("seq").over(by_message))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "opened", "message", "seq", F.col("event") != "open", "event", "role", "text")
    )
    return ordered.mapInPandas(_fold, MESSAGES)


def _fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Final messages from events sorted by conversation, message and sequence."""
    key, role, parts, position = None, "", [], -1
    columns = ["conv_id", "position", "formatted", "loss_start", "loss_end"]
    for batch in batches:
        done = []
        for conv_id, message, event, who, text in zip(*(batch[c] for c in ("conv_id", "message", "event", "role", "text"))):
            if key != (conv_id, message):
                if key is not None:
                    done.append((key[0], position, *render(role, "".join(parts))))
                position = position + 1 if key is not None and key[0] == conv_id else 0
                key, role, parts = (conv_id, message), who or "", []
            if event in ("edit", "regenerate"):
                parts = []
            parts.append(text or "")
        yield pd.DataFrame(done, columns=columns)
    if key is not None:
        yield pd.DataFrame([(key[0], position, *render(role, "".join(parts)))], columns=columns)


def read_back(messages: DataFrame) -> DataFrame:
    """Digests of every conversation, recovered from its rendered messages.

    Returns (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars). `messages` must come
    straight from `format_conversations`, whose order the stream relies on.
    """
    schema = (
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
    return messages.mapInPandas(_digest, schema)


def _digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    conv, turns, loss = None, hashlib.sha256(), hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for batch in batches:
        done = []
        for conv_id, formatted, start, end in zip(*(batch[c] for c in ("conv_id", "formatted", "loss_start", "loss_end"))):
            if conv_id != conv:
                if conv is not None:
                    done.append((conv, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), formatted_chars))
                conv, turns, loss = conv_id, hashlib.sha256(), hashlib.sha256()
                n_turns = loss_chars = formatted_chars = 0
            role, text = parse(formatted)
            turns.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
            learned = unescape(formatted[start:end])
            loss.update(learned.encode("utf-8", "surrogatepass"))
            n_turns += 1
            loss_chars += len(learned)
            formatted_chars += len(formatted)
        yield pd.DataFrame(done, columns=columns)
    if conv is not None:
        last = (conv, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), formatted_chars)
        yield pd.DataFrame([last], columns=columns)
