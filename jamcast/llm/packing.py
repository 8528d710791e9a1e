"""Sequence packing for tokenised documents, using bounded-space best-fit bin packing.

Each partition streams its documents through a fixed number of open windows (bins). A piece goes into
the best-fitting window; if none has room, the fullest is emitted. Only the windows that are
still open at the end are shuffled, to be merged with those of other partitions.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import batched, count, groupby
from operator import attrgetter, itemgetter
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from jamcast.llm.memory import release_freed_memory
from jamcast.llm.tokenising import TOKEN_DTYPE, Encoder
from jamcast.storage.scratch import stage

# Approximate number of leftover windows per merge group. Each group may leave one partially filled.
MERGED_WINDOWS = 256

_SEQUENCES_PER_PARTITION = 1 << 32
_WINDOWS_PER_BATCH = 1024
_NUMERIC_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECE_SCHEMA = (
    ", ".join(f"{name} long" for name in _NUMERIC_COLUMNS)
    + ", ids binary, leftover boolean"
)


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing.

    A window is emitted with at most ``max_gap`` unused token slots. If the fullest window has more,
    a piece that fits in no window is split to fill it. With ``max_gap = length``, only documents
    longer than a sequence are split.
    """

    length: int = 1024
    end_id: int = 0
    open_windows: int = 128
    max_gap: int = 8

    def __post_init__(self):
        if self.length < 1 or self.open_windows < 1:
            raise ValueError(
                "the length and the number of open windows must be positive"
            )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenise ``text`` without truncation, append the EOS token, and assign every token to exactly one piece.

    Returns one row per piece with ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence, contiguous from 0) and ``ids``
    (little-endian uint32). Sequence ids are unique but not consecutive, and which pieces share a
    sequence depends on the partitioning. The tokenizer file is only needed on the driver.

    Null or empty text yields only the EOS token. Null document ids and duplicate rows are packed like
    any other row. Other columns are ignored. Empty input produces empty output.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    packed = texts.mapInArrow(
        partial(_pack_partition, definition, packing), _PIECE_SCHEMA
    )
    # Materialise the result so that executor loss can't cause a partition to be repacked differently.
    staged = stage(packed, leftovers=expr("count_if(leftover AND offset = 0)"))
    pieces = staged.frame
    num_groups = staged.figures["leftovers"] // MERGED_WINDOWS + 1

    def merge_group(leftovers: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _to_batches(_merge_leftovers(packing, leftovers), leftover=False)
        )

    group_key = pmod(xxhash64("sequence_id"), lit(num_groups))
    merged = (
        pieces.where("leftover")
        .groupBy(group_key.alias("merger"))
        .applyInArrow(merge_group, _PIECE_SCHEMA)
    )
    return pieces.where("NOT leftover").unionByName(merged).drop("leftover")


def assemble_sequences(
    pieces: DataFrame, length: int = PackingConfig.length, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``piece_lengths`` (for attention masks) and padded ``ids``.

    Each sequence is padded to ``length``, unless its token count is a power of two.
    """
    sequences = (
        pieces.groupBy("sequence_id")
        .agg(
            expr("sort_array(collect_list(struct(offset, length, ids))) AS parts"),
            F.sum("length").alias("n"),
        )
        .withColumn(
            "ids",
            expr("aggregate(parts.ids, X'', (so_far, more) -> concat(so_far, more))"),
        )
    )
    pad_expr = f"rpad(ids, {TOKEN_DTYPE.itemsize * length}, X'{np.array(pad_id, TOKEN_DTYPE).tobytes().hex()}')"
    return sequences.selectExpr(
        "sequence_id",
        "parts.length AS piece_lengths",
        f"if(bit_count(n) = 1, ids, {pad_expr}) AS ids",
    )


class Piece(NamedTuple):
    """A contiguous span of a document's token ids."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def split(self, size: int) -> tuple[Self, Self]:
        """Split after ``size`` tokens. The head is copied so that it doesn't keep the full array alive."""
        doc_id, doc_tokens, start, ids = self
        head = Piece(doc_id, doc_tokens, start, ids[:size].copy())
        return head, Piece(doc_id, doc_tokens, start + size, ids[size:])


@dataclass
class Window:
    """A bin that collects the pieces of one sequence."""

    sequence_id: int
    free: int
    pieces: list[Piece] = field(default_factory=list)

    def take(self, piece: Piece) -> Piece:
        """Add as much of the piece as fits, and return the remainder."""
        head, remainder = piece.split(self.free)
        self.pieces.append(head)
        self.free -= len(head.ids)
        return remainder


@dataclass
class OpenWindows:
    """Windows with remaining capacity, sorted fullest first."""

    packing: PackingConfig
    windows: list[Window] = field(default_factory=list)

    def place(
        self, piece: Piece, sequence_ids: Iterator[int], limit: int
    ) -> Iterator[Window]:
        """Place a piece, opening new windows up to ``limit``, and yield any completed windows."""
        sort_key = attrgetter("free")
        while size := len(piece.ids):
            best_fit = bisect_left(self.windows, size, key=sort_key)
            if best_fit < len(self.windows):
                window = self.windows.pop(best_fit)
            elif size >= self.packing.length or len(self.windows) < limit:
                window = Window(next(sequence_ids), self.packing.length)
            else:
                window = self.windows.pop(0)
                if window.free <= self.packing.max_gap:
                    yield window
                    continue
            piece = window.take(piece)
            if window.free:
                insort(self.windows, window, key=sort_key)
            else:
                yield window

    def merge(self) -> Iterator[Window]:
        """Repeatedly redistribute the emptiest window's pieces to the others, and yield the resulting windows."""
        while len(self.windows) > 1:
            emptiest = self.windows.pop()
            reusable_ids = iter([emptiest.sequence_id])
            for piece in emptiest.pieces:
                yield from self.place(piece, reusable_ids, limit=1)
        yield from self.windows


def _pack_partition(
    definition: Broadcast, packing: PackingConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sequence_ids = count(TaskContext.get().partitionId() * _SEQUENCES_PER_PARTITION)
    open_windows = OpenWindows(packing)
    eos = np.array([packing.end_id], TOKEN_DTYPE)

    def iter_completed_windows() -> Iterator[Window]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(definition.value)
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"]), strict=True
            ):
                piece = Piece(doc_id, len(ids) + 1, 0, np.concatenate([ids, eos]))
                yield from open_windows.place(piece, sequence_ids, packing.open_windows)

    yield from _to_batches(iter_completed_windows(), leftover=False)
    yield from _to_batches(open_windows.windows, leftover=True)
    release_freed_memory()


def _merge_leftovers(packing: PackingConfig, leftovers: pa.Table) -> Iterator[Window]:
    windows = []
    rows = sorted(leftovers.to_pylist(), key=itemgetter("sequence_id", "offset"))
    for sequence_id, pieces in groupby(rows, itemgetter("sequence_id")):
        windows.append(window := Window(sequence_id, packing.length))
        for row in pieces:
            window.take(
                Piece(
                    row["doc_id"],
                    row["doc_tokens"],
                    row["start"],
                    np.frombuffer(row["ids"], TOKEN_DTYPE),
                )
            )
    return OpenWindows(packing, sorted(windows, key=attrgetter("free"))).merge()


def _to_batches(windows: Iterable[Window], leftover: bool) -> Iterator[pa.RecordBatch]:
    for window_batch in batched(windows, _WINDOWS_PER_BATCH):
        rows = []
        for window in window_batch:
            offset = 0
            for doc_id, doc_tokens, start, ids in window.pieces:
                rows.append(
                    (
                        doc_id,
                        start,
                        len(ids),
                        doc_tokens,
                        window.sequence_id,
                        offset,
                        ids.tobytes(),
                    )
                )
                offset += len(ids)
        *numeric_values, ids = zip(*rows)
        columns = {
            name: pa.array(values, pa.int64())
            for name, values in zip(_NUMERIC_COLUMNS, numeric_values)
        }
        yield pa.record_batch(
            columns | {"ids": pa.array(ids), "leftover": np.full(len(rows), leftover)}
        )
