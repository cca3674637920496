"""Format conversations for training and audit the formatted output."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    isnull,
    lit,
)

from footfall.llm.chat_template import Turn, parse, render, unescape
from footfall.llm.tasks import map_partitions, sanitize_text
from footfall.operators.joins import lookup_join
from footfall.storage.scratch import materialize

TURNS_PER_SECTION = 4096
PART_CHARS = 2**20

_CHARS_PER_ROW = 32
_PART_SCHEMA = (
    "conv_id bigint, section bigint, part int, text string,"
    " loss_spans array<struct<start: bigint, stop: bigint>>"
)
_AUDIT_SCHEMA = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,"
    " formatted_chars bigint"
)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batch_rows(rows: Iterable[tuple], max_chars: int) -> Iterator[list[tuple]]:
    """Group rows into batches, flushing each once its estimated size reaches ``max_chars``."""
    batch, n_chars = [], 0
    for row in rows:
        batch.append(row)
        n_chars += _CHARS_PER_ROW + sum(
            len(value) for value in row if isinstance(value, str)
        )
        if n_chars >= max_chars:
            yield batch
            batch, n_chars = [], 0
    if batch:
        yield batch


def _columns(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    return (list(zip(*batch)) for batch in _batch_rows(rows, PART_CHARS))


def format_chats(
    turns: DataFrame,
    turns_per_section: int = TURNS_PER_SECTION,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Render ``turns`` (conv_id, turn, role, text) and verify that the output round-trips.

    Returns conv_id, section, part, text, loss_spans (half-open character ranges of the assistant's
    text), n_escaped and is_whole. A typical conversation produces one row. Very large ones are
    split by turn number into sections that run in separate tasks, then at turn boundaries into
    parts of about ``part_chars``. Concatenating by section and part gives the full rendered text.

    A null text or role is treated as empty, and text is never truncated. Turns are sorted by turn
    number (nulls last), then by role and text. Duplicate rows are kept as separate turns. Rows with
    a null conv_id form one conversation. Other columns are ignored. Empty input gives empty output.
    """

    def render_parts(batches):
        for (*section_key, is_multi_section), rows in groupby(
            _rows(batches), itemgetter(0, 1, 2)
        ):
            turn_batches = _batch_rows((Turn(*row[3:]) for row in rows), part_chars)
            lookahead = list(islice(turn_batches, 2))
            for part, turn_batch in enumerate(chain(lookahead, turn_batches)):
                yield *section_key, part, *render(
                    turn_batch
                ), not is_multi_section and len(lookahead) == 1

    section = call_function("div", col("turn").cast("bigint"), lit(turns_per_section))
    section = coalesce(section, lit(2**63 - 1)).alias("section")
    turns = turns.select(
        "conv_id", section, "turn", sanitize_text("role").alias("role"), sanitize_text()
    )
    multi_section_flags = turns.groupBy("conv_id").agg(
        (F.min("section") < F.max("section")).alias("spread")
    )
    sorted_turns = (
        lookup_join(
            turns,
            materialize(multi_section_flags.filter("spread")),
            ["conv_id"],
            "left",
        )
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", "section", asc_nulls_last("turn"), "role", "text"
        )
        .withColumn("spread", coalesce("spread", isnull("conv_id")))
    )
    return map_partitions(
        sorted_turns.select("conv_id", "section", "spread", "role", "text"),
        lambda batches: _columns(render_parts(batches)),
        f"{_PART_SCHEMA}, n_escaped bigint, is_whole boolean",
    )


def _compute_audit_record(parts: Iterable[tuple]) -> tuple:
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for conv_id, _, _, text, spans, _ in parts:
        turns = parse(text)
        if turns is None:
            raise ValueError(f"conversation {conv_id} does not follow the template")
        loss_text = "".join(
            unescape(text[span["start"] : span["stop"]]) for span in spans
        )
        turns_digest.update(
            "".join(f"{role}\n{content}\n" for role, content in turns).encode()
        )
        loss_digest.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(text)
    return (
        n_turns,
        turns_digest.hexdigest(),
        loss_chars,
        loss_digest.hexdigest(),
        formatted_chars,
    )


def audit_formatted_chats(formatted_df: DataFrame) -> DataFrame:
    """Parse ``format_chats`` output and checksum each conversation's turns and loss mask text.

    Single-row conversations are hashed before the shuffle. Hashing is sequential, so the parts of
    a split conversation are shuffled to one task and streamed through it one at a time.
    """

    def audit_before_shuffle(batches):
        for row in _rows(batches):
            *part, is_whole = row
            yield (
                (*part[:3], None, None, _compute_audit_record([row]))
                if is_whole
                else (*part, None)
            )

    def audit_after_shuffle(batches):
        for conv_id, parts in groupby(_rows(batches), itemgetter(0)):
            *_, audit = first_part = next(parts)
            yield conv_id, *(
                audit.values()
                if audit
                else _compute_audit_record(chain([first_part], parts))
            )

    partial_audit_df = map_partitions(
        formatted_df.select(
            "conv_id", "section", "part", "text", "loss_spans", "is_whole"
        ),
        lambda batches: _columns(audit_before_shuffle(batches)),
        f"{_PART_SCHEMA}, audit struct<{_AUDIT_SCHEMA}>",
    )
    return map_partitions(
        partial_audit_df.repartition("conv_id").sortWithinPartitions(
            "conv_id", "section", "part"
        ),
        lambda batches: _columns(audit_after_shuffle(batches)),
        f"conv_id bigint, {_AUDIT_SCHEMA}",
    )
