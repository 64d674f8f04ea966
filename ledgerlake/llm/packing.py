"""Packing of documents into training sequences of one length, with few open sequences at a time.

A task reads documents one after another and keeps a fixed number of sequences open.
A document goes to the open sequence with the least room that still holds it.  If none
has the room, the fullest one is filled up with the start of the document and leaves,
and the rest of the document goes on.  So only documents that fit nowhere are cut.
What is still open when the tasks end is packed once more, the leftovers of many tasks
in one, until a single task closes the last sequences.

Distinct words are encoded once by each worker, as a blank always ends a token.
"""

from __future__ import annotations

import os
import struct
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import cache, partial, reduce
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.text import column
from ledgerlake.session import written

OPEN_SEQUENCES = 64  # sequences that a task keeps open
MERGED_TASKS = 64  # tasks whose leftovers one task packs together
KNOWN_CHARS = 20 << 20  # characters of encoded words that a worker remembers
SLICE = 1 << 20  # characters of a text that are encoded at once
OUT_BYTES = 8 << 20  # token ids returned in one batch
ID_BYTES = 4


class Piece(NamedTuple):
    """A run of a document's tokens; ``start`` counts the tokens before it."""

    doc: Any
    start: int
    ids: bytes
    doc_tokens: int


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text",
                   max_tokens: int = 2048) -> DataFrame:
    """The pieces of all documents, each with its place in a training sequence.

    A document is its tokens under the model in the file ``tokenizer``, which must end
    a token at every blank and drop the blank, then ``end_id``.  Per piece: the
    document's id, ``start`` (tokens of the document before it), ``length``, ``ids``
    (little-endian 32-bit token ids), ``doc_tokens`` (of the whole document),
    ``sequence_id`` and ``offset`` (where the piece stands in the sequence).  Sequences
    hold ``max_tokens`` tokens; only a few last ones are shorter, and their lengths are
    powers of two, so that they form batches without padding.

    A null or empty text is a document of ``end_id`` alone.  Ids may be null or
    repeated; each row is a document of its own.
    """
    rows = docs.select(column(docs, doc_id).alias("doc"), column(docs, text).alias("text"))
    longs = lambda *names: [T.StructField(n, T.LongType()) for n in names]
    schema = T.StructType([rows.schema["doc"], *longs("start", "length"), T.StructField("ids", T.BinaryType()),
                           *longs("doc_tokens", "sequence_id", "offset", "open_in")])
    packed = written(rows.mapInArrow(partial(_pack, tokenizer, end_id, max_tokens), schema), "packed")
    tables, left = [packed], packed.filter("open_in IS NOT NULL")
    while (last := left.agg(F.max("open_in")).first()[0]) is not None:
        merge = _merger(len(tables), last < MERGED_TASKS, max_tokens)
        packed = written(left.groupBy(F.expr(f"open_in div {MERGED_TASKS}").alias("task")).applyInArrow(merge, schema), "packed")
        tables, left = [*tables, packed], packed.filter("open_in IS NOT NULL")
    return reduce(DataFrame.union, tables).filter("open_in IS NULL").drop("open_in").withColumnRenamed("doc", doc_id)


def _pack(tokenizer: str, end_id: int, max_tokens: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encode, end = word_encoder(tokenizer), end_id.to_bytes(ID_BYTES, "little")
    task = TaskContext.get().partitionId()
    sequences, kind = Sequences(task << 32, max_tokens), pa.null()
    for batch in batches:
        kind = batch.schema.field("doc").type
        for doc, text in zip(batch["doc"].to_pylist(), batch["text"]):
            ids = encode(text.as_py() or "") + end
            sequences.place(Piece(doc, 0, ids, len(ids) // ID_BYTES))
            if sequences.size > OUT_BYTES:
                yield sequences.closed(kind)
    yield sequences.closed(kind)
    yield sequences.left(kind, task)


def _merger(round_: int, last: bool, max_tokens: int):
    """Packs the leftovers of several tasks together; the ``last`` task leaves nothing open."""
    def merge(key: tuple[pa.Scalar, ...], left: pa.Table) -> pa.Table:
        task, kind = key[0].as_py(), left.schema.field("doc").type
        sequences = Sequences((round_ << 56) + (task << 32), max_tokens)
        for row in left.sort_by([("sequence_id", "ascending"), ("offset", "ascending")]).to_pylist():
            sequences.place(Piece(row["doc"], row["start"], row["ids"], row["doc_tokens"]))
        if last:
            sequences.finish()
        return pa.Table.from_batches([sequences.closed(kind), sequences.left(kind, task)])
    return merge


class Sequences:
    """Open sequences, and the pieces of those closed since they were last taken."""

    def __init__(self, first_id: int, max_tokens: int):
        self.next_id, self.max_tokens, self.most = first_id, max_tokens, OPEN_SEQUENCES
        self.room: list[tuple[int, int]] = []  # room and id of each open sequence, the fullest first
        self.held: dict[int, list[Piece]] = {}
        self.rows: list[tuple] = []
        self.size = 0

    def place(self, piece: Piece) -> None:
        while True:
            tokens = len(piece.ids) // ID_BYTES
            at = bisect_left(self.room, (tokens,))
            if at == len(self.room):
                if tokens <= self.max_tokens and len(self.room) < self.most or not self.room:
                    self.open()
                    at = len(self.room) - 1
                else:
                    at = 0
            room, sequence = self.room.pop(at)
            head, rest = cut(piece, room)
            self.held[sequence].append(head)
            if tokens < room:
                insort(self.room, (room - tokens, sequence))
            else:
                self.close(self.held.pop(sequence))
            if not rest:
                return
            piece = rest

    def open(self) -> None:
        self.room.append((self.max_tokens, self.next_id))
        self.held[self.next_id] = []
        self.next_id += 1

    def close(self, pieces: list[Piece], open_in: int | None = None) -> None:
        offset = 0
        for piece in pieces:
            length = len(piece.ids) // ID_BYTES
            self.rows.append((piece.doc, piece.start, length, piece.ids, piece.doc_tokens, self.next_id, offset, open_in))
            self.size += len(piece.ids)
            offset += length
        self.next_id += 1

    def finish(self) -> None:
        """Close all: the emptiest fill up the others, and the last one is cut into powers of two."""
        self.most = 1
        while len(self.room) > 1:
            for piece in self.held.pop(self.room.pop()[1]):
                self.place(piece)
        for room, sequence in self.room:
            pieces, used = self.held.pop(sequence), self.max_tokens - room
            while used:
                size = 1 << (used.bit_length() - 1)
                used -= size
                full = []
                while size:
                    head, rest = cut(pieces.pop(0), size)
                    full.append(head)
                    size -= len(head.ids) // ID_BYTES
                    pieces = [rest, *pieces] if rest else pieces
                self.close(full)
        self.room = []

    def closed(self, kind: pa.DataType) -> pa.RecordBatch:
        """The pieces of closed sequences; they are forgotten here."""
        columns = list(zip(*self.rows)) or [()] * 8
        self.rows, self.size = [], 0
        kinds = [kind, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4]
        names = ["doc", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "open_in"]
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    def left(self, kind: pa.DataType, task: int) -> pa.RecordBatch:
        """The pieces of the sequences still open."""
        for _, sequence in self.room:
            self.close(self.held[sequence], task)
        return self.closed(kind)


def cut(piece: Piece, tokens: int) -> tuple[Piece, Piece | None]:
    """The first ``tokens`` of a piece, and the rest if there is one."""
    at = tokens * ID_BYTES
    if len(piece.ids) <= at:
        return piece, None
    return piece._replace(ids=piece.ids[:at]), piece._replace(ids=piece.ids[at:], start=piece.start + tokens)


@cache
def word_encoder(path: str):
    """A function from a text to its token ids, as little-endian 32-bit integers."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(path)
    known: dict[str, bytes] = {"": b""}
    chars = 0

    def parts(word: str) -> tuple[str, str]:
        """A word of letters, folded if that is plain, and the mark behind it; they never share a token."""
        body, mark = (word[:-1], word[-1]) if word[-1] in ".,;:!?" else (word, "")
        if not body.isalpha():
            return word, ""
        return body.lower() if body.isascii() else body, mark

    def learn(words: set[str]) -> None:
        nonlocal chars
        if chars > KNOWN_CHARS:
            known.clear()
            known[""], chars = b"", 0
        found = {word: parts(word) for word in words if word not in known}
        new = [part for part in {part for pair in found.values() for part in pair} if part not in known]
        for part, encoding in zip(new, model.encode_batch_fast(new, add_special_tokens=False)):
            ids = encoding.ids
            known[part] = struct.pack(f"<{len(ids)}I", *ids)
        known.update({word: known[body] + known[mark] for word, (body, mark) in found.items()})
        chars += sum(map(len, found)) + sum(map(len, new))

    def encode(text: str) -> bytes:
        text, at, done = text.replace("\n", " "), 0, []
        while at < len(text):
            end = text.find(" ", at + SLICE)
            end = len(text) if end < 0 else end
            words = text[at:end].split(" ")
            try:
                done.append(b"".join(map(known.__getitem__, words)))
            except KeyError:
                learn(set(words))
                done.append(b"".join(map(known.__getitem__, words)))
            at = end
        return b"".join(done)

    return encode
