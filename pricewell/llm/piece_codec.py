"""SentencePiece encoding and decoding with a table of distinct chunks.

In a vocabulary without pieces that continue across a white-space marker, each
marker run with the word behind it is segmented independently of the rest. A
task therefore keeps a table of the distinct chunks it has met, asks the
library about each once, and joins the ids back in text order. The table is emptied
at a fixed number of chunks, so memory stays bounded whatever the texts hold.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from pricewell.llm.words import pieces

MARK = "▁"
#: Chunks kept in a task's table, and the longest chunk kept.
TABLE_CHUNKS, LONGEST_KEPT = 200_000, 64
_CHUNK = re.compile(f"[ {MARK}]+[^ {MARK}]*")


def load_model(path: str) -> bytes:
    """The model file's bytes, checked for what the chunk table relies on."""
    with open(path, "rb") as f:
        model = f.read()
    codec = sentencepiece.SentencePieceProcessor(model_proto=model)
    vocabulary = [codec.id_to_piece(k) for k in range(codec.get_piece_size())]
    if any(MARK in p.lstrip(MARK) for p in vocabulary):
        raise ValueError("the vocabulary has pieces that cross a white-space marker")
    if codec.encode("a  b ") != codec.encode("a") + codec.encode(" b") + [codec.piece_to_id(MARK)]:
        raise ValueError("the model changes white space or adds no marker before a text")
    return model


class ChunkEncoder:
    """Encodes whole texts through the chunk table."""

    def __init__(self, codec: sentencepiece.SentencePieceProcessor) -> None:
        self.codec, self.table = codec, {}

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as packed 32-bit integers."""
        if not text:
            return b""
        chunks = _CHUNK.findall(" " + text)
        table = self.table
        new = [c for c in set(chunks) if c not in table]
        if len(table) + len(new) > TABLE_CHUNKS:
            table.clear()
            new = list(set(chunks))
        # The library puts a marker before each text, in place of the chunk's own first one.
        for chunk, ids in zip(new, self.codec.encode([c[1:] for c in new], num_threads=1)):
            table[chunk] = np.array(ids if len(chunk) > 1 else [self.codec.piece_to_id(MARK)], np.int32).tobytes()
        ids = b"".join(map(table.__getitem__, chunks))
        if len(table) > TABLE_CHUNKS:
            table.clear()
        for chunk in new:
            if len(chunk) > LONGEST_KEPT:
                table.pop(chunk, None)
        return ids


def encode_pieces(documents: DataFrame, model: bytes) -> DataFrame:
    """The input with ``ids`` (array<int>) in place of every whole ``text``; null and empty texts have no ids."""
    kept = [f for f in documents.schema if f.name not in ("text", "ids")]
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(sentencepiece.SentencePieceProcessor(model_proto=shared.value))
        for batch in batches:
            for row, part in pieces(batch["text"]):
                ids = [encoder.encode(t.as_py() or "") for t in part]
                ends = np.cumsum([0, *map(len, ids)]) // 4
                yield pa.RecordBatch.from_arrays(
                    [*[column.slice(row, len(part)) for column in batch.columns[:-1]],
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))],
                    [*batch.schema.names[:-1], "ids"])
    columns = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept)
    return documents.select(*[f.name for f in kept], "text").mapInArrow(run, f"{columns}ids array<int>")


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """The input's columns and ``decoded``, the text that the library makes of ``ids`` (null ids: an empty text)."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        for batch in batches:
            for k in range(0, len(batch), 256):
                part = batch.slice(k, 256)
                texts = [codec.decode(ids.values.to_numpy(zero_copy_only=False).tolist()) if ids.is_valid and len(ids) else "" for ids in part["ids"]]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{columns}, decoded string")
