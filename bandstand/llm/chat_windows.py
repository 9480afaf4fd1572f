"""Chat formatting into training windows of a token budget.

Turns are never cut. A window holds as many turns as fit, found on the running sum of their tokens. Every
window repeats the system turn, and as many of the latest turns as a small history budget allows; only the
assistant texts that are new in a window count towards the loss. Conversations are streamed in turn order, so
a task holds one window at a time, however long a conversation is.
"""

from __future__ import annotations

import hashlib
import os
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
MARKED = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>\n", re.S)
SCHEMA = "conv_id bigint, window bigint, text string, n_repeated int, n_tokens bigint, loss array<struct<start:int,end:int>>"
TYPE = pa.schema(
    [("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()), ("n_repeated", pa.int32()), ("n_tokens", pa.int64())]
    + [("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]
)


def escape(text: str) -> str:
    r"""Put one more backslash into each ``<|``, ``<\|``, ``<\\|`` ..., so that no mark is left in the text."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


class Windows:
    """The windows of one conversation; ``add`` takes its turns in order and gives each window that is full."""

    def __init__(self, conv_id: int, budget: int, history: int):
        self.conv_id, self.budget, self.history = conv_id, budget, history
        self.count, self.system = 0, None
        self.start([])

    def start(self, repeated: list[tuple[str, str, int]]) -> None:
        self.turns, self.repeated, self.sums = [], 0, [0]
        for turn in repeated:
            self.put(turn)
        self.repeated = len(repeated)

    def put(self, turn: tuple[str, str, int]) -> None:
        self.turns.append(turn)
        self.sums.append(self.sums[-1] + turn[2])

    def add(self, turn: tuple[str, str, int]) -> dict | None:
        full = None
        if self.sums[-1] + turn[2] > self.budget and len(self.turns) > self.repeated:
            full = self.close()
            fixed = [self.system] if self.system else []
            room = min(self.history, self.budget - turn[2] - sum(t[2] for t in fixed))
            first = max(bisect_left(self.sums, self.sums[-1] - max(room, 0)), len(fixed))
            self.start(fixed + self.turns[first:])
        if turn[0] == "system" and not self.count and not self.turns:
            self.system = turn
        self.put(turn)
        return full

    def close(self) -> dict:
        parts, loss, at = [], [], 0
        for n, (role, text, _) in enumerate(self.turns):
            head = f"{TURN}{escape(role)}{TEXT}"
            text = escape(text)
            if role == "assistant" and n >= self.repeated:
                loss.append({"start": at + len(head), "end": at + len(head) + len(text)})
            parts.append(f"{head}{text}{END}\n")
            at += len(parts[-1])
        self.count += 1
        out = {"conv_id": self.conv_id, "window": self.count - 1, "text": "".join(parts), "n_repeated": self.repeated}
        return out | {"n_tokens": self.sums[-1], "loss": loss}


def count_tokens(turns: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``size``, the tokens of each formatted turn, to rows (conv_id, turn, role, text), wherever they lie."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_path)
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                marked = [f"{TURN}{escape(r)}{TEXT}{escape(t)}{END}\n" for r, t in zip(*(c.to_pylist() for c in part.columns[2:]))]
                sizes = [len(x.ids) for x in tokenizer.encode_batch_fast(marked, add_special_tokens=False)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(sizes, pa.int64())], [*part.schema.names, "size"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in turns.schema)
    return turns.mapInArrow(run, f"{kinds}, size bigint")


def format_windows(turns: DataFrame, tokenizer_path: str, budget: int = 2048, history: int = 256) -> DataFrame:
    """Format rows (conv_id, turn, role, text) into windows of at most ``budget`` tokens.

    Gives ``conv_id``, ``window`` (from 0), ``text``, ``n_repeated`` (turns at its start that an earlier window
    had), ``n_tokens`` and ``loss`` (character spans). A turn above the budget makes a window of its own, beside the
    system turn. NULL role or text counts as empty. Turns that share a number follow by role and text, repeated
    rows are kept, and other columns are ignored.
    """
    slim = turns.select(F.col("conv_id").cast("bigint"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    sized = count_tokens(slim, tokenizer_path).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                ids, _, *turn = (c.to_pylist() for c in batch.slice(i, 500).columns)
                out = []
                for conv_id, *one in zip(ids, *turn):
                    if now is None or now.conv_id != conv_id:
                        out.append(now and now.close())
                        now = Windows(conv_id, budget, history)
                    out.append(now.add(tuple(one)))
                yield pa.RecordBatch.from_pylist([x for x in out if x], TYPE)
        if now:
            yield pa.RecordBatch.from_pylist([now.close()], TYPE)

    return sized.mapInArrow(run, SCHEMA)


def read_back(windows: DataFrame) -> DataFrame:
    """Recover each conversation from its windows and sum it up, to hold against the source.

    Gives ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, newline, text, newline for each turn), ``loss_chars``
    and ``loss_sha256`` (of all text under the loss mask) and ``formatted_chars``.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = pa.schema([(n, pa.string() if n.endswith("sha256") else pa.int64()) for n in names])
    slim = windows.select("conv_id", "window", "text", "n_repeated", "loss").repartition("conv_id").sortWithinPartitions("conv_id", "window")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        started, now, turns, loss, sums = False, None, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]

        def row() -> tuple:
            return now, sums[0], turns.hexdigest(), sums[1], loss.hexdigest(), sums[2]

        for batch in batches:
            done = []
            for conv_id, _, text, repeated, spans in zip(*(c.to_pylist() for c in batch.columns)):
                if not started or conv_id != now:
                    if started:
                        done.append(row())
                    started, now, turns, loss, sums = True, conv_id, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                for role, said in MARKED.findall(text)[repeated:]:
                    turns.update(f"{unescape(role)}\n{unescape(said)}\n".encode())
                    sums[0] += 1
                for span in spans:
                    said = unescape(text[span["start"] : span["end"]])
                    loss.update(said.encode())
                    sums[1] += len(said)
                sums[2] += len(text)
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip(kinds.names, r)) for r in done], kinds)
        if started:
            yield pa.RecordBatch.from_pylist([dict(zip(kinds.names, row()))], kinds)

    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return slim.mapInArrow(run, schema)
