"""Rendering conversations for training, with a mask over the assistant's words.

A turn is written as ``[INST]role[/INST]text</s>``.  Those control strings are escaped inside
roles and texts, so the rendered text can be read back.  The whole conversation is encoded once,
with the place of every token, and a binary search finds the tokens of each assistant turn.
"""

from __future__ import annotations

import functools
import hashlib
import re
from bisect import bisect_left, bisect_right

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer, processors

from tillflow.llm.columns import with_python_column

HEAD, BODY, END = "[INST]", "[/INST]", "</s>"
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_CONTROL = re.compile("|".join(map(re.escape, (HEAD, BODY, END))))
_TURN = re.compile(rf"{re.escape(HEAD)}(.*?){re.escape(BODY)}(.*?){re.escape(END)}", re.DOTALL)

FORMATTED = "struct<text:string,token_ids:array<int>,loss_mask:array<boolean>,loss_spans:array<struct<start:int,end:int>>>"


def escape(text: str) -> str:
    """The text with backslashes doubled and a backslash inside each control string."""
    return _CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def render(turns: list[dict]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and the span of each assistant text in it."""
    parts, at, spans = [], 0, []
    for turn in turns:
        role, text = turn["role"] or "", escape(turn["text"] or "")
        start = at + len(head := HEAD + escape(role) + BODY)
        if role == "assistant":
            spans.append((start, start + len(text)))
        parts += [head, text, END]
        at = start + len(text) + len(END)
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn, read back from a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


@functools.lru_cache(maxsize=2)
def chat_tokenizer(model: str) -> Tokenizer:
    """The tokenizer of a JSON file's content, with the control strings as tokens of their own."""
    tokenizer = Tokenizer.from_str(model)
    tokenizer.encode_special_tokens = True
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    tokenizer.add_tokens([AddedToken(x, normalized=False) for x in (HEAD, BODY, END)])
    return tokenizer


def mask(offsets: list[tuple[int, int]], spans: list[tuple[int, int]]) -> tuple[list[bool], list[tuple[int, int]]]:
    """For sorted token offsets: whether each token takes part in the loss, and the text that those tokens cover.

    A token takes part if it overlaps one of the sorted ``spans``; of its text only the part inside counts.
    """
    starts, ends = [a for a, _ in offsets], [b for _, b in offsets]
    chosen, covered = [False] * len(offsets), []
    for start, end in spans:
        first, last = bisect_right(ends, start), bisect_left(starts, end)
        chosen[first:last] = [True] * (last - first)
        if first < last:
            covered.append((max(start, starts[first]), min(end, ends[last - 1])))
    return chosen, covered


def format_conversations(turns: DataFrame, model: str) -> DataFrame:
    """``(conv_id, formatted)`` for each conversation of ``turns(conv_id, turn, role, text)``.

    ``model`` is the content of a byte-level tokenizer's JSON file.  Turns are ordered by ``turn``
    (null first), then role and text; repeated rows are repeated turns.  A null role or text is
    empty.  Rows without a ``conv_id`` form one conversation.  A conversation is one training
    example and lies in one row.
    """
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    def formatted(conversations: list[list[dict]]) -> list[dict]:
        tokenizer, out = chat_tokenizer(model), []
        for conversation in conversations:
            text, spans = render(conversation)
            encoding = tokenizer.encode(text, add_special_tokens=False)
            chosen, covered = mask(encoding.offsets, spans)
            out.append({"text": text, "token_ids": encoding.ids, "loss_mask": chosen, "loss_spans": [{"start": a, "end": b} for a, b in covered]})
        return out

    return with_python_column(whole, "formatted", FORMATTED, "turns", formatted).select("conv_id", "formatted")


def read_back(conversations: DataFrame) -> DataFrame:
    """Counts and digests of what ``format_conversations`` wrote, read from its output alone."""

    def digests(formatted: list[dict]) -> list[dict]:
        out = []
        for row in formatted:
            text, turns = row["text"], parse(row["text"])
            loss = "".join(unescape(text[x["start"] : x["end"]]) for x in row["loss_spans"])
            said = "".join(f"{role}\n{words}\n" for role, words in turns)
            out.append(
                {
                    "n_turns": len(turns),
                    "turns_sha256": hashlib.sha256(said.encode()).hexdigest(),
                    "loss_chars": len(loss),
                    "loss_sha256": hashlib.sha256(loss.encode()).hexdigest(),
                    "formatted_chars": len(text),
                }
            )
        return out

    kind = "struct<n_turns:long,turns_sha256:string,loss_chars:long,loss_sha256:string,formatted_chars:long>"
    return with_python_column(conversations, "digests", kind, "formatted", digests).select("conv_id", "digests.*")
