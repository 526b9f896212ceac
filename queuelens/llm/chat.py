"""Format conversations with a chat template and find each turn's span by incremental rendering.

The template is a black box: a function from turns to text. Each conversation
is rendered turn by turn. What a longer prefix adds to the output of the one
before is the span of the new turn; if the earlier output changes, the template
rewrites history and no span can be trusted.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]

# A private-use letter that marks where a turn's text goes.
PROBE = "\ue000"

# Control strings of the template below. A backslash after the first character
# marks one that belongs to a text; strings that already have some get one more.
_CONTROL = re.compile(r"([\[<])(\\*/?INST\]|\\*/s>)")
_ESCAPED = re.compile(r"([\[<])\\(\\*/?INST\]|\\*/s>)")
_TURN = re.compile(r"\[INST\](.*?)\[/INST\](.*?)</s>", re.DOTALL)


def escaped(text: str) -> str:
    """The text with its control strings disarmed."""
    return _CONTROL.sub(r"\1\\\2", text)


def unescaped(text: str) -> str:
    """The text that :func:`escaped` was given."""
    return _ESCAPED.sub(r"\1\2", text)


def marked_turns(turns: Sequence[Turn]) -> str:
    """A template that marks every turn: ``[INST]role[/INST]text</s>``."""
    return "".join(f"[INST]{escaped(role)}[/INST]{escaped(text)}</s>" for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that :func:`marked_turns` was given."""
    return [(unescaped(role), unescaped(text)) for role, text in _TURN.findall(formatted)]


def turn_spans(template: Template, turns: Sequence[Turn]) -> tuple[str, list[tuple[int, int]] | None]:
    """The rendered turns and the span of each turn's text, or None if the template rewrites history.

    A probe letter in place of a turn's text shows what the template puts
    before and after it.
    """
    done, spans = template([]), []
    for count, (role, _) in enumerate(turns, 1):
        now = template(turns[:count])
        if not now.startswith(done):
            return template(turns), None
        probe = template([*turns[: count - 1], (role, PROBE)])
        start = probe.find(PROBE, len(done))
        end = len(now) - (len(probe) - start - 1)
        if not probe.startswith(done) or start < 0 or end < start or now[:start] != probe[:start] or now[end:] != probe[start + 1 :]:
            return template(turns), None
        spans.append((start, end))
        done = now
    return done, spans


def _formatted(template: Template, learned_roles: frozenset[str]):
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, masks, stable = [], [], []
            for turns in batch.column("turns"):
                turns = [(t["role"] or "", t["text"] or "") for t in turns.as_py()]
                text, spans = turn_spans(template, turns)
                texts.append(text)
                stable.append(spans is not None)
                masks.append([{"start": a, "end": b} for (role, _), (a, b) in zip(turns, spans or []) if role in learned_roles])
            columns = [batch.column("conv_id"), pa.array(texts, pa.string()), pa.array(masks, kind), pa.array(stable, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "formatted", "loss_spans", "stable"])

    return run


def formatted_chats(
    rows: DataFrame, template: Template = marked_turns, learned_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """One formatted text per conversation of ``rows`` (``conv_id, turn, role, text``).

    Returns ``conv_id, formatted, loss_spans, stable``. ``loss_spans`` are the
    code point ranges of the texts of ``learned_roles``. ``stable`` is false,
    with no spans, where the template rewrites earlier turns. Turns are ordered
    by ``turn``, those without one first; equal ones by role, then text. Null
    roles and texts count as empty. One conversation is one value, so it must
    fit into a task, and its cost grows with the square of its turns.
    """
    turn = F.struct("turn", F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    kind = rows.schema["conv_id"].dataType.simpleString()
    return chats.mapInArrow(
        _formatted(template, frozenset(learned_roles)),
        f"conv_id {kind}, formatted string, loss_spans array<struct<start:long,end:long>>, stable boolean",
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist()):
            turns = read_turns(text)
            loss = "".join(unescaped(text[s["start"] : s["end"]]) for s in spans)
            told = "".join(f"{role}\n{said}\n" for role, said in turns)
            rows.append((len(turns), sha256(told.encode()).hexdigest(), len(loss), sha256(loss.encode()).hexdigest(), len(text)))
        names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        columns = [pa.array([row[i] for row in rows], pa.string() if "sha" in n else pa.int64()) for i, n in enumerate(names)]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], ["conv_id", *names])


def chat_digests(rows: DataFrame) -> DataFrame:
    """Format conversations, read them back, and digest what the output holds.

    ``turns_sha256`` covers role and text of each turn, each followed by a line
    break; ``loss_sha256`` all text under the loss mask. So two runs, or a run
    and its source, can be compared without their texts.
    """
    kind = rows.schema["conv_id"].dataType.simpleString()
    return formatted_chats(rows).mapInArrow(
        _digests,
        f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
