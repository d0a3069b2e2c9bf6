"""Format conversations as training text with a loss mask, using columnar operations.

A turn is written as `<|im_start|>role\\ntext<|im_end|>\\n`. In roles and texts, backslashes are
doubled and `<|` becomes `<\\|` to prevent special token injection. Newlines in roles are also
escaped with a backslash. Removing the leading backslash of each escape restores the original.
"""

import hashlib
import itertools
import re
from collections.abc import Iterable
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    collect_list,
    expr,
    isnull,
    lit,
    replace,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from starsift.llm.arrays import (
    Batches,
    byte_view,
    list_offsets,
    lengths_to_offsets,
    sum_segments,
    concat_ranges,
    sanitize_utf8,
    slice_by_size,
    to_struct_array,
)
from starsift.llm.tables import keep
from starsift.operators.keys import build_skewed_key_filter, lookup_join

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
LOSS_ROLE = "assistant"
MAX_TURNS = 1_024

_TURN_PATTERN = re.compile(
    rf"{re.escape(TURN_START)}((?:[^\\\n]|\\.)*+)\n(.*?){re.escape(TURN_END)}",
    re.DOTALL,
)
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_PARTS_PER_RANGE = 1 << 32
_PART_SCHEMA = "text string, loss_spans array<struct<start: long, end: long>>"
_DIGEST_SCHEMA = (
    "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string"
)


def format_conversations(
    turns: DataFrame, *, loss_role: str = LOSS_ROLE, max_turns: int = MAX_TURNS
) -> DataFrame:
    """Format rows of (conv_id, turn, role, text) as (conv_id, section, part, text, loss_spans).

    `loss_spans` holds the half-open byte ranges of the text written by `loss_role`, excluding
    special tokens. Each conversation produces one row unless it is very long: every `max_turns`
    turn numbers form a section that can be formatted in a separate task, and each part holds at
    most `max_turns` of a section's rows. Concatenating the output in (section, part) order gives
    the full conversation. A section skewed by many tied rows is split across tasks, which leaves
    gaps in its part numbers.

    Null roles and texts are treated as empty, and text is never truncated. Rows with a null conv_id
    form one conversation. Null turns sort last, ties are broken by role and text, and duplicate
    rows are kept. Other columns are ignored, and empty input produces no rows.
    """
    return _format_sections(_partition_turns(turns, max_turns), loss_role, max_turns)


def _turn_order() -> list[Column | str]:
    return [asc_nulls_last("turn"), "role", "text"]


def _partition_turns(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add `section` and `range`, which is the range partition id in skewed sections, else 0."""
    section = expr(
        f"greatest(coalesce(bigint(turn), {2**63 - 1}) DIV {max_turns}, 0) AS section"
    )
    df = turns.select(
        "conv_id", section, "turn", sanitize_utf8("role"), sanitize_utf8("text")
    )
    unsplit = df.withColumn("range", lit(0))
    is_skewed = build_skewed_key_filter(df, ["conv_id", "section"])
    if is_skewed is None:
        return unsplit
    # `origin` is a tiebreaker that lets duplicate rows span range partitions.
    skewed = df.filter(is_skewed).withColumn("origin", spark_partition_id())
    repartitioned = skewed.repartitionByRange("conv_id", *_turn_order(), "origin").drop(
        "origin"
    )
    # Range boundaries are sampled, so materialize the result to give every reader the same ones.
    return unsplit.filter(~is_skewed).union(
        keep(repartitioned.withColumn("range", spark_partition_id()))
    )


def _format_sections(df: DataFrame, loss_role: str, max_turns: int) -> DataFrame:
    partition_keys = ("conv_id", "section", "range")
    window = Window.partitionBy(*partition_keys).orderBy(*_turn_order())
    part = expr(f"range * {_PARTS_PER_RANGE} + place DIV {max_turns}")
    turn = struct(
        "place",
        replace(_escape("role"), lit("\n"), lit("\\\n")).alias("role"),
        _escape("text").alias("text"),
        (col("role") == loss_role).alias("in_loss"),
    )
    parts = (
        df.withColumn("place", row_number().over(window) - 1)
        .groupBy(*partition_keys, part.alias("part"))
        .agg(sort_array(collect_list(turn)).alias("turns"))
    )
    formatted = parts.withColumn(
        "formatted", arrow_udf(_format_parts, _PART_SCHEMA)("turns")
    )
    return formatted.select("conv_id", "section", "part", "formatted.*")


def _escape(column: str) -> Column:
    escaped = replace(column, lit("\\"), lit("\\\\"))
    return replace(escaped, lit("<|"), lit("<\\|"))


def _format_parts(parts: pa.Array) -> pa.Array:
    lengths = pc.binary_length(parts.flatten().field("text")).to_numpy()
    sizes = sum_segments(lengths + len(TURN_START + TURN_END), list_offsets(parts))
    return pa.concat_arrays(
        [_assemble_turns(parts[chunk]) for chunk in slice_by_size(sizes)]
    )


def _assemble_turns(parts: pa.ListArray) -> pa.StructArray:
    """Copy the five segments of every turn into one buffer, with one scatter per segment type."""
    turns = parts.flatten()
    turn_offsets = list_offsets(parts)
    prefix, newline, suffix = (
        pa.repeat(s, len(turns)) for s in (TURN_START, "\n", TURN_END)
    )
    columns = [prefix, turns.field("role"), newline, turns.field("text"), suffix]
    sources = [byte_view(column) for column in columns]
    lengths = np.column_stack([np.diff(offsets) for _, offsets in sources])
    offsets = lengths_to_offsets(lengths.ravel())
    starts = offsets[:-1].reshape(lengths.shape)

    buffer = pa.allocate_buffer(int(offsets[-1]))
    target = np.frombuffer(buffer, np.uint8)
    for segment, (data, _) in enumerate(sources):
        target[concat_ranges(starts[:, segment], lengths[:, segment])] = data
    part_offsets = offsets[turn_offsets * len(columns)]
    texts = pa.LargeStringArray.from_buffers(
        len(parts), pa.py_buffer(part_offsets), buffer
    )

    in_loss = turns.field("in_loss").to_numpy(zero_copy_only=False)
    relative_starts = (
        starts - np.repeat(part_offsets[:-1], np.diff(turn_offsets))[:, None]
    )
    *_, text_start, text_end = relative_starts[in_loss].T
    spans = to_struct_array(start=text_start, end=text_end)
    return to_struct_array(
        text=texts.cast(pa.string()),
        loss_spans=pa.ListArray.from_arrays(
            lengths_to_offsets(in_loss)[turn_offsets], spans
        ),
    )


def unescape(content: str) -> str:
    """Restore an escaped role or text to its original value."""
    return _ESCAPE_PATTERN.sub(r"\1", content)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse formatted text back into (role, text) pairs."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def audit_formatting(turns: DataFrame, *, max_turns: int = MAX_TURNS) -> DataFrame:
    """Format `turns`, parse the output back and compute checksums for each conversation.

    `turns_sha256` hashes each turn's role and text, both newline-terminated. `loss_chars` and
    `loss_sha256` cover the unescaped text in the loss spans. `formatted_chars` is the output
    length. Hashing is sequential, so all parts of a conversation stream through one task. Only
    conversations formatted by multiple tasks need a second shuffle.
    """
    # Wrap the id in a struct to make the join key null-safe.
    df = _partition_turns(turns, max_turns).withColumn("key", struct("conv_id"))
    split_keys = keep(df.filter("section > 0 OR range > 0").select("key").distinct())
    flagged = lookup_join(
        df, split_keys.withColumn("is_split", lit(True)), ["key"], "left"
    )
    unsplit_parts = _format_sections(
        flagged.filter(isnull("is_split")), LOSS_ROLE, max_turns
    )
    split_parts = _format_sections(flagged.filter("is_split"), LOSS_ROLE, max_turns)
    parts = unsplit_parts.union(split_parts.repartition("conv_id"))
    id_type = turns.select("conv_id").dtypes[0][1]
    return parts.sortWithinPartitions("conv_id", "section", "part").mapInArrow(
        _digest_conversations,
        f"conv_id {id_type}, {_DIGEST_SCHEMA}, formatted_chars long",
    )


def _digest_conversations(batches: Batches) -> Batches:
    first = next(batches, None)
    if first is None:
        return
    parts = (
        part
        for batch in itertools.chain([first], batches)
        for part in batch.to_pylist()
    )
    conversations = itertools.groupby(parts, itemgetter("conv_id"))
    digests = (
        (conv_id, _digest_conversation(conv_parts))
        for conv_id, conv_parts in conversations
    )
    while chunk := list(itertools.islice(digests, 4_096)):
        conv_ids, values = zip(*chunk)
        conv_ids = pa.array(conv_ids, first["conv_id"].type)
        yield pa.RecordBatch.from_pylist(values).add_column(0, "conv_id", conv_ids)


def _digest_conversation(parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in parse_turns(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        data = part["text"].encode()
        for span in part["loss_spans"]:
            text = unescape(data[span["start"] : span["end"]].decode())
            loss_hash.update(text.encode())
            loss_chars += len(text)
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
