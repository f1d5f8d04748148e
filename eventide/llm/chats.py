"""Chat formatting: conversations to training text with a loss mask, and back.

A template marks the turns with control strings. Where a turn's own text holds
a control string, a backslash goes in after its first character (and one more
where there are some already), so no text can pose as a marker and reading the
output back gives every turn as it was.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.templates import compile_template

CHAT_TEMPLATE = (
    "{% for turn in turns %}"
    "{% if turn.role == 'assistant' %}<s>{% generation %}{{ turn.text | guard }}{% endgeneration %}</s>"
    "{% elif turn.role == 'user' %}[INST]{{ turn.text | guard }}[/INST]"
    "{% else %}[ROLE]{{ turn.role | guard }}[/ROLE]{{ turn.text | guard }}[/TURN]{% endif %}"
    "{% endfor %}"
)
_CONTROL = r"(/?(?:s>|INST\]|ROLE\]|TURN\]))"
_BARE = re.compile(r"([<\[])(\\*)" + _CONTROL)
_GUARDED = re.compile(r"([<\[])\\(\\*)" + _CONTROL)
_TURN = re.compile(r"<s>(.*?)</s>|\[INST\](.*?)\[/INST\]|\[ROLE\](.*?)\[/ROLE\](.*?)\[/TURN\]", re.DOTALL)


def guard(text: str) -> str:
    """The text with its control strings broken up."""
    return _BARE.sub(r"\1\\\2\3", text)


def unguard(text: str) -> str:
    return _GUARDED.sub(r"\1\2\3", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a conversation in the form of ``CHAT_TEMPLATE``."""
    found = []
    for m in _TURN.finditer(formatted):
        if m[1] is not None:
            found.append(("assistant", unguard(m[1])))
        elif m[2] is not None:
            found.append(("user", unguard(m[2])))
        else:
            found.append((unguard(m[3]), unguard(m[4])))
    return found


def format_conversations(turns: DataFrame, template: str = CHAT_TEMPLATE, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``(conversation, formatted, loss_mask)``: one row for each conversation.

    ``loss_mask`` lists start and end of the text to learn, in code points. Rows
    go by turn (null first), equal ones by role and text; a null role or text is
    empty. A conversation becomes one string, so it must fit into a task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, {"guard": guard})
        for batch in batches:
            done = [render({"turns": rows}) for rows in batch.column(1).to_pylist()]
            masks = pa.array([[{"start": a, "end": b} for a, b in marks] for _, marks in done], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([t for t, _ in done], pa.string()), masks], names=["conversation", "formatted", "loss_mask"])

    row = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    whole = turns.groupBy(F.col(conv_col).alias("conversation")).agg(F.sort_array(F.collect_list(row)).alias("turns"))
    kind = turns.schema[conv_col].dataType.simpleString()
    return whole.mapInArrow(run, f"conversation {kind}, formatted string, loss_mask array<struct<start:long,end:long>>").withColumnRenamed("conversation", conv_col)


def read_conversations(formatted: DataFrame) -> DataFrame:
    """The rows of ``format_conversations`` with ``turns`` (role and text) and
    ``learned`` (the texts under the loss mask), both read from the output."""

    @F.arrow_udf("struct<turns:array<struct<role:string,text:string>>,learned:array<string>>")
    def read(texts: pa.Array, masks: pa.Array) -> pa.Array:
        rows = []
        for text, mask in zip(texts.to_pylist(), masks.to_pylist()):
            turns = [{"role": role, "text": own} for role, own in read_turns(text)]
            rows.append({"turns": turns, "learned": [unguard(text[m["start"] : m["end"]]) for m in mask]})
        return pa.array(rows, pa.struct([("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), ("learned", pa.list_(pa.string()))]))

    return formatted.withColumn("_read", read("formatted", "loss_mask")).select(*formatted.columns, "_read.turns", "_read.learned")
