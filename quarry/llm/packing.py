"""Packing tokenised documents into training sequences without padding or mixed documents.

A document's tokens are cut into pieces whose lengths are powers of two: full sequences first, then
the binary digits of what is left. Each piece is a sequence of its own, and sequences of equal length
are numbered together, so a batch drawn from one length bucket needs no padding and attention never
crosses a document boundary.
"""

from __future__ import annotations

import functools
import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.numbering import numbered
from quarry.llm.text import whole_text
from quarry.session import checkpoint_dir

#: What a remembered word takes besides its characters and ids: two byte strings and a dictionary entry.
_ENTRY_BYTES = 170


def binary_lengths(tokens: int, longest: int = 2048) -> list[int]:
    """Power-of-two lengths that add up to ``tokens``, longest first, none over ``longest``."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << bit for bit in reversed(range(longest.bit_length())) if rest >> bit & 1]


class WordTokens:
    """Token ids of whole texts as little-endian 32-bit bytes.

    The tokenizer drops white space and never joins characters across it, so a text's ids are those of
    its words in turn. New words are encoded in one batch and remembered until they and their ids take up
    ``memory`` bytes; then all are forgotten.
    """

    def __init__(self, tokenizer_json: str, memory: int = 200_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self.memory = memory
        self._known: dict[bytes, bytes] = {}
        self._held = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        known = self._known
        if self._held > self.memory:
            known.clear()
            self._held = 0
        split = [text.encode("utf-8").split() for text in texts]
        new = list(set().union(*split).difference(known))
        for start in range(0, len(new), 10_000):
            part = new[start:start + 10_000]
            found = self._tokenizer.encode_batch_fast([w.decode("utf-8") for w in part], add_special_tokens=False)
            ids = [array("I", e.ids).tobytes() for e in found]
            known.update(zip(part, ids))
            self._held += sum(map(len, part)) + sum(map(len, ids)) + _ENTRY_BYTES * len(part)
        return [b"".join(map(known.__getitem__, words)) for words in split]


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordTokens:
    return WordTokens(tokenizer_json)


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                   longest: int = 2048, end_id: int = 1, with_ids: bool = True) -> DataFrame:
    """One row per piece: ``<id_col>, start, length, ids_crc32, doc_tokens, sequence_id, offset`` and ``ids``.

    ``end_id`` closes every document, so NULL and empty texts still give one piece of one token.
    ``start`` counts the document's tokens before the piece and ``offset`` is 0, as every piece fills a
    sequence. Sequences are numbered from 0, shortest bucket first, in an order that mixes documents.
    ``with_ids=False`` leaves the token ids out. ``tokenizer_path`` is a tokenizer file that the caller's
    process can open (by default ``word_bpe_49k.json`` in ``TOKENIZER_DIR``). Repeated rows are packed
    once each; other columns are ignored; an empty table gives no pieces.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    checkpoint_dir(docs.sparkSession)
    closing = np.array([end_id], "<u4").tobytes()
    id_type = docs.schema[id_col].dataType.simpleString()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                rows, ids = [], []
                for row, tokens in enumerate(encoder.encode(part.column(1).to_pylist())):
                    tokens += closing
                    start, total = 0, len(tokens) // 4
                    for length in binary_lengths(total, longest):
                        own = tokens[4 * start:4 * (start + length)]
                        rows.append((row, start, length, zlib.crc32(own), total))
                        if with_ids:
                            ids.append(np.frombuffer(own, "<i4"))
                        start += length
                if rows:
                    columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                    columns[0] = part.column(0).take(columns[0])
                    yield pa.RecordBatch.from_arrays(columns + [pa.array(ids, pa.list_(pa.int32()))] * with_ids,
                                                     ["id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * with_ids)

    schema = f"id {id_type}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    cut = (docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text")).mapInArrow(pieces, schema)
           .withColumn("__mix", F.xxhash64("id", "start")).checkpoint())
    packed, _ = numbered(cut, ["length", "__mix", "id", "start"], "sequence_id")
    return packed.select(F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         F.lit(0).cast("long").alias("offset"), *["ids"] * with_ids)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document's tokens lie in padding-free sequences of at most 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), with_ids=False)
