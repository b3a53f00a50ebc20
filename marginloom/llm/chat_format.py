"""Render conversations as training text with a loss mask, and parse that text back into turns."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from marginloom.llm.chat_template import compile_template
from marginloom.llm.frames import make_arrow_udf, configure_workers, text_or_empty
from marginloom.operators.ordering import with_running_aggregates
from marginloom.operators.relational import (
    join_lookup,
    join_large_tables,
    union_by_name,
)
from marginloom.sources.scratch import checkpoint

# A chunk (the `stretch` column) is a range of a conversation's turn numbers. It is considered skewed when
# it averages more than `_ROWS_PER_TURN_NUMBER` rows per number in that range.
_CHUNK_KEYS = ["conversation", "stretch"]
_ROWS_PER_TURN_NUMBER = 4
_MAX_BROADCAST_CHUNKS = 200_000

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RENDERED_TYPE = pa.struct({"text": pa.string(), "loss_spans": pa.list_(_SPAN_TYPE)})
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatFormat:
    """A chat template, its reserved control strings, and a regex that captures a turn's role and text.

    A control string inside a role or text is escaped with a backslash after its first character, and every
    backslash is doubled, so message content cannot inject a turn delimiter.
    """

    template: str
    controls: Sequence[str]
    turn_pattern: str
    constants: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )

    def escape(self, text: str) -> str:
        """Escape control strings and backslashes in the text."""
        return self._to_escape.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Reverse `escape` to restore the original text."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def turns(self, formatted: str) -> list[tuple[str, str]]:
        """Parse formatted text into one unescaped `(role, text)` pair per turn."""
        matches = re.findall(self.turn_pattern, formatted, re.DOTALL)
        return [(self.unescape(role), self.unescape(text)) for role, text in matches]

    @cached_property
    def _to_escape(self) -> re.Pattern:
        patterns = [
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        ]
        return re.compile("|".join([r"\\", *patterns]))


TAGGED_TURNS = ChatFormat(
    template=r"""
        {%- for message in messages -%}
          {{ '<' + tag + '>' }}{{ message.role }}<text>
          {%- if message.role in learned_roles -%}
            {% generation %}{{ message.content }}{% endgeneration %}
          {%- else -%}
            {{ message.content }}
          {%- endif -%}
          {{ '</' + tag + '>\n' }}
        {%- endfor -%}
        {%- if add_generation_prompt %}{{ '<' + tag + '>' }}assistant<text>{% endif -%}
    """,
    controls=("<turn>", "<text>", "</turn>"),
    turn_pattern=r"<turn>(.*?)<text>(.*?)</turn>\n",
    constants={
        "tag": "turn",
        "learned_roles": ("assistant",),
        "add_generation_prompt": False,
    },
)


def format_conversations(
    turns: DataFrame, chat_format: ChatFormat = TAGGED_TURNS, turns_per_row: int = 256
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as `conv_id`, `first_turn`, `text`, `loss_spans`.

    Loss spans are the `[start, end)` code point ranges of the row's text inside generation blocks. Each
    output row holds at most `turns_per_row` turns, so long conversations are rendered in parallel. When
    `is_whole` is false, concatenate the rows by `first_turn` (a zero-based turn index) for the full text.

    A null role or text is treated as empty, and rows with a null `conv_id` form one conversation. Every
    input row is a turn: ties on `turn` are broken by role and text, and null turn numbers sort last. Other
    columns are dropped, and empty input gives empty output. Skew from repeated turn numbers or duplicate
    rows is spread across all tasks. An invalid template raises `TemplateError` before any job starts.
    """
    render = compile_template(chat_format.template, chat_format.constants)
    escape = chat_format.escape

    def render_parts(parts: pa.StructArray) -> pa.StructArray:
        rendered = []
        for part in parts.to_pylist():
            messages = [
                {"role": escape(turn["role"]), "content": escape(turn["text"])}
                for turn in part["turns"]
            ]
            output = render(messages, part["first_turn"], part["length"])
            rendered.append((output.text, output.spans))
        return pa.array(rendered, _RENDERED_TYPE)

    render_udf = make_arrow_udf(
        render_parts, from_arrow_type(_RENDERED_TYPE).simpleString()
    )
    parts = union_by_name(
        indexed_turns.groupBy(
            *_CHUNK_KEYS, "length", expr(f"index div {turns_per_row:d}")
        ).agg(
            F.min("index").alias("first_turn"),
            sort_array(collect_list(struct("index", "role", "text"))).alias("turns"),
        )
        for indexed_turns in _index_turns(turns, turns_per_row)
    )
    return (
        parts.withColumn(
            "rendering", render_udf(struct("turns", "first_turn", "length"))
        )
        .withColumn("is_whole", size("turns") == col("length"))
        .select("conversation.conv_id", "first_turn", "is_whole", "rendering.*")
    )


def compute_conversation_digests(
    formatted: DataFrame, chat_format: ChatFormat = TAGGED_TURNS
) -> DataFrame:
    """Parse formatted conversations and compute digests to verify that nothing was lost or injected.

    Returns, per `conv_id`: `n_turns`, `turns_sha256` (over each role and text, both newline-terminated),
    `loss_chars` and `loss_sha256` (over the unescaped text in the loss spans), and `formatted_chars`.
    Hashing is inherently sequential, so the rows of a long conversation stream through a single task.
    """
    configure_workers(formatted.sparkSession)
    multipart_df = formatted.where("NOT is_whole").repartition("conv_id")
    single_part_digests, multipart_digests = (
        df.mapInArrow(
            partial(_compute_digest_batches, chat_format),
            from_arrow_schema(_DIGEST_SCHEMA),
        )
        for df in (
            formatted.where("is_whole"),
            multipart_df.sortWithinPartitions("conv_id", "first_turn"),
        )
    )
    return single_part_digests.union(multipart_digests)


def _index_turns(turns: DataFrame, chunk_size: int) -> list[DataFrame]:
    """Add each turn's `index` and its conversation's `length`. Skewed chunks get a separate DataFrame."""
    chunk_id = expr(f"cast(turn as long) div {chunk_size:d}")
    turns = turns.select(
        # Wrap the id in a struct to make the join key null-safe.
        struct(col("conv_id").cast("long").alias("conv_id")).alias("conversation"),
        coalesce(chunk_id, lit((1 << 63) - 1)).alias("stretch"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    conv_window = Window.partitionBy("conversation")
    counts = turns.groupBy(_CHUNK_KEYS).count()
    chunk_offset = F.sum("count").over(conv_window.orderBy("stretch")) - col("count")
    chunks = counts.withColumns(
        {"earlier": chunk_offset, "length": F.sum("count").over(conv_window)}
    )

    is_skewed = col("count") > _ROWS_PER_TURN_NUMBER * chunk_size
    skewed_count = counts.where(is_skewed).count()
    if not skewed_count:
        return [_index_turns_by_chunk(turns, chunks)]
    skewed_chunks = checkpoint(chunks.where(is_skewed))
    if skewed_count <= _MAX_BROADCAST_CHUNKS:
        skewed_chunks = broadcast(skewed_chunks)
    return [
        _index_turns_by_chunk(
            join_lookup(turns, skewed_chunks, _CHUNK_KEYS, "left_anti"), chunks
        ),
        _index_skewed_turns(join_lookup(turns, skewed_chunks, _CHUNK_KEYS)),
    ]


def _turn_order() -> list[Column]:
    return [asc_nulls_last("turn"), asc("role"), asc("text")]


def _index_turns_by_chunk(turns: DataFrame, chunks: DataFrame) -> DataFrame:
    """Index turns with a window function, sorting each chunk in a single task."""
    row_number = F.row_number().over(
        Window.partitionBy(_CHUNK_KEYS).orderBy(_turn_order())
    )
    return join_large_tables(turns, chunks, _CHUNK_KEYS).withColumn(
        "index", col("earlier") + row_number - 1
    )


def _index_skewed_turns(turns: DataFrame) -> DataFrame:
    """Index each chunk's distinct turns with a distributed sort, then explode duplicates across all tasks."""
    copies = col("copies")
    first = col("first")
    last = col("earlier") + col("end") - 1
    distinct = turns.groupBy(turns.columns).agg(count("*").alias("copies"))
    batch_size = ceil(sqrt(copies))
    return (
        with_running_aggregates(
            distinct.withColumn("end", copies),
            _turn_order(),
            {"end": F.sum},
            by=_CHUNK_KEYS,
        )
        .withColumn("first", explode(sequence(last - copies + 1, last, batch_size)))
        .repartition(
            turns.sparkSession.sparkContext.defaultParallelism, *_CHUNK_KEYS, first
        )
        .withColumn(
            "index", explode(sequence(first, least(first + batch_size - 1, last)))
        )
    )


def _compute_digest_batches(
    chat_format: ChatFormat, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def compute_digest(conv_id: int | None, parts: Iterator[dict]) -> dict:
        turns_hash, loss_hash = sha256(), sha256()
        counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
        for part in parts:
            counts["formatted_chars"] += len(part["text"])
            for role, text in chat_format.turns(part["text"]):
                counts["n_turns"] += 1
                turns_hash.update(f"{role}\n{text}\n".encode())
            for span in part["loss_spans"]:
                loss_text = chat_format.unescape(
                    part["text"][span["start"] : span["end"]]
                )
                counts["loss_chars"] += len(loss_text)
                loss_hash.update(loss_text.encode())
        return {
            "conv_id": conv_id,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
            **counts,
        }

    rows = (row for batch in batches for row in batch.to_pylist())
    digests = (
        compute_digest(conv_id, parts)
        for conv_id, parts in groupby(rows, itemgetter("conv_id"))
    )
    while digest_batch := list(islice(digests, 4096)):
        yield pa.RecordBatch.from_pylist(digest_batch, _DIGEST_SCHEMA)
