"""Packing documents into as few token sequences of fixed length as possible.

Pieces are dealt at random to partitions, and each partition packs its own by best-fit decreasing.
Dual-feasible functions give a lower bound on the sequences that a partition needs. A partition that
meets its bound is certified and stays as it is. The others keep their full sequences and exchange
the rest of their pieces for another run, until a run saves no sequence. Only lengths are moved;
texts are tokenised once, where they are read.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..lake import read_table
from .tasks import flat_map_rows, stored

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
#: Pieces that a partition packs, about.
PARTITION_PIECES = 100_000

#: How byte-level vocabularies of this kind split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"


class Tokenizer:
    """A byte-pair vocabulary, sent to the tasks and made ready once in each process."""

    def __init__(self, lines: bytes, model: str):
        self.lines, self.model, self.encoding = lines, model, None

    @classmethod
    def from_file(cls, path: str | None = None) -> Tokenizer:
        """Reads a rank file and the JSON file of the same name beside it.

        By default these are byte_bpe_50k.tiktoken and .json in the folder TOKENIZER_DIR.
        """
        ranks = Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
        return cls(ranks.read_bytes(), ranks.with_suffix(".json").read_text("utf-8"))

    def __reduce__(self):
        return Tokenizer, (self.lines, self.model)

    def __call__(self, text: str | None) -> list[int]:
        if self.encoding is None:
            import tiktoken

            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self.lines.splitlines())}
            self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})
        try:
            return self.encoding.encode(text or "", allowed_special="all")
        except ValueError:  # a run of about a million blanks; the slower library has no such limit
            from tokenizers import Tokenizer as Model

            return Model.from_str(self.model).encode(text, add_special_tokens=False).ids


def cut(tokens: int, size: int = SEQUENCE_TOKENS) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all of full length but perhaps the first."""
    first = tokens % size or size
    return [(0, min(first, tokens)), *((at, size) for at in range(first, tokens, size))]


def best_fit(lengths: np.ndarray, size: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each piece by best-fit decreasing, and the room left in each sequence."""
    sequence, offset, room = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    open_by_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0  # bit r is set if an open sequence has room r
    order = np.argsort(-lengths, kind="stable")
    for piece, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = rooms >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            into = open_by_room[space].pop()
            if not open_by_room[space]:
                rooms ^= 1 << space
        else:
            space, into = size, len(room)
            room.append(size)
        sequence[piece], offset[piece] = into, size - space
        left = room[into] = space - length
        if left:
            open_by_room[left].append(into)
            rooms |= 1 << left
    return sequence, offset, np.array(room, np.int64)


def least_sequences(lengths: np.ndarray, size: int = SEQUENCE_TOKENS) -> int:
    """Lower bound on the sequences that hold the pieces, from dual-feasible functions.

    For each e up to half a sequence, pieces longer than size - e count as a whole sequence,
    shorter ones than e as nothing, and the rest by their length.
    """
    count = np.bincount(lengths, minlength=size + 1)
    tokens = np.concatenate(([0], np.cumsum(count * np.arange(size + 1))))
    above = np.concatenate(([0], np.cumsum(count)))
    e = np.arange(size // 2 + 1)
    whole = above[-1] - above[size - e + 1]
    return int((whole + -(-(tokens[size - e + 1] - tokens[e]) // size)).max())


def _pack(size: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        lengths = table.column("length").to_numpy()
        sequence, offset, room = best_fit(lengths, size)
        settled = room == 0 if len(room) > least_sequences(lengths, size) else np.ones(len(room), bool)
        part = table.column("part").to_numpy()
        made = {"sequence_id": (part << 32) + sequence, "offset": offset, "settled": settled[sequence]}
        return pa.table({**{name: table.column(name) for name in PIECE}, **made})

    return run


PIECE = ("doc_id", "piece", "start", "length", "ids_crc32")
PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, settled boolean"


def pack_documents(documents: DataFrame, tokenizer: Tokenizer, size: int = SEQUENCE_TOKENS, pieces: int = PARTITION_PIECES) -> DataFrame:
    """Places the tokens of every row of `documents` (doc_id, text) in sequences of `size` tokens.

    Returns a row for each piece: doc_id, piece (from 0), start in the document's tokens, length,
    ids_crc32 (of its ids as little-endian 32-bit numbers), sequence_id and offset there. Each
    document ends with END_TOKEN, which is all that a null or empty text has. Only documents longer
    than a sequence are cut. Repeated rows are packed once each. Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenized(doc: int | None, text: str | None) -> Iterator[tuple]:
        ids = np.array([*shared.value(text), END_TOKEN], "<u4")
        for piece, (start, length) in enumerate(cut(len(ids), size)):
            yield doc, piece, start, length, zlib.crc32(ids[start : start + length].tobytes())

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    waiting = stored(flat_map_rows(documents.select(F.col("doc_id").cast("long"), "text"), tokenized, schema))
    placed, before, run = [], None, 0
    while count := waiting.count():
        parts = -(-count // pieces)
        dealt = waiting.select(*PIECE, (F.pmod(F.xxhash64("doc_id", "piece", F.lit(run)), F.lit(parts)) + (run << 24)).alias("part"))
        packed = stored(dealt.groupBy("part").applyInArrow(_pack(size), PLACED))
        used = packed.select("sequence_id").distinct().count()
        if before is not None and used >= before[1]:
            placed.append(before[0])  # the exchange saved nothing
            break
        placed.append(packed.filter("settled"))
        before = packed.filter("not settled"), packed.filter("not settled").select("sequence_id").distinct().count()
        waiting, run = before[0], run + 1
    if not placed:
        return waiting.select(*PIECE, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return reduce(DataFrame.unionByName, placed).drop("settled")


def packed_ids(documents: DataFrame, packed: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """The sequences themselves: sequence_id and ids, for a result of `pack_documents`.

    A document's rows are told apart by doc_id, which must be unique here.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)
    ids = flat_map_rows(
        documents.select(F.col("doc_id").cast("long"), "text"),
        lambda doc, text: ((doc, [*shared.value(text), END_TOKEN]),), "doc_id long, ids array<int>",
    )
    part = F.struct("offset", F.slice("ids", (F.col("start") + 1).cast("int"), F.col("length").cast("int")).alias("ids"))
    together = ids.join(packed, "doc_id").groupBy("sequence_id").agg(F.sort_array(F.collect_list(part)).alias("parts"))
    return together.select("sequence_id", F.flatten("parts.ids").alias("ids"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(read_table(spark, root, "documents"), Tokenizer.from_file())
