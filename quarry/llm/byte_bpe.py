"""Byte-level BPE: encoding text to token ids by merge ranks, and decoding ids to bytes.

Each match of the split pattern is merged on its own. Candidate merges wait in one bucket per rank, and
a two-level bitmap of the non-empty buckets gives the lowest rank by finding its first set bit, so a
merge costs the same in a piece of a million bytes as in a short word. Buckets hold positions in a
linked list of the piece's parts; an entry whose pair has changed since is stale and is skipped.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
import os
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text import whole_text

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: always merges the pair of lowest rank, leftmost first.

    A part is named by its first byte's position; ``after`` and ``before`` link the parts, and ``rank_at``
    holds the rank of the pair that starts at a part, if the two merge at all.
    """
    whole = ranks.get(piece)
    if whole is not None:
        return [whole]
    size, find = len(piece), ranks.get
    after, before = list(range(1, size + 1)), list(range(-1, size))
    after.append(size)
    rank_at = [find(piece[i:i + 2]) for i in range(size - 1)]
    rank_at.append(None)
    buckets: dict[int, list[int]] = {}
    leaves: dict[int, int] = {}
    summary = 0
    fresh = enumerate(rank_at)
    while True:
        for at, rank in fresh:
            if rank is None:
                continue
            if rank in buckets:
                heapq.heappush(buckets[rank], at)
            else:
                buckets[rank] = [at]
                leaf = rank >> 8
                leaves[leaf] = leaves.get(leaf, 0) | 1 << (rank & 255)
                summary |= 1 << leaf
        at = None
        while summary and at is None:
            leaf = (summary & -summary).bit_length() - 1
            bits = leaves[leaf]
            rank = leaf << 8 | (bits & -bits).bit_length() - 1
            bucket = buckets[rank]
            at = heapq.heappop(bucket)
            if not bucket:
                del buckets[rank]
                leaves[leaf] = bits = bits & (bits - 1)
                if not bits:
                    summary &= summary - 1
            if rank_at[at] != rank:
                at = None
        if at is None:
            break
        gone = after[at]
        rank_at[gone] = None
        end = after[at] = after[gone]
        before[end] = at
        rank_at[at] = find(piece[at:after[end]]) if end < size else None
        fresh = [(at, rank_at[at])]
        left = before[at]
        if left >= 0:
            rank_at[left] = find(piece[left:end])
            fresh.append((left, rank_at[left]))
    ids, at = [], 0
    while at < size:
        ids.append(ranks[piece[at:after[at]]])
        at = after[at]
    return ids


class PieceIds(dict):
    """The ids of pieces seen before; a new piece is merged when it is first looked up."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: str) -> tuple[int, ...]:
        ids = tuple(merge_piece(piece.encode("utf-8"), self.ranks))
        if len(piece) <= 64:
            self[piece] = ids
        return ids


class ByteBpe:
    """Encoder and decoder for one rank file, remembering the ids of about ``memory`` pieces."""

    def __init__(self, rank_file: bytes, memory: int = 1_000_000):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.tokens = [token for token, _ in sorted(self.ranks.items(), key=lambda item: item[1])]
        self.decimals = [str(number) for number in range(len(self.tokens))]
        self.memory = memory
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._known = PieceIds(self.ranks)

    def encode(self, text: str) -> list[int]:
        if len(self._known) > self.memory:
            self._known.clear()
        return list(chain.from_iterable(map(self._known.__getitem__, self._split(text))))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@functools.lru_cache(maxsize=1)
def _coder(rank_file: bytes) -> ByteBpe:
    return ByteBpe(rank_file)


def encode_documents(docs: DataFrame, rank_path: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                     digests_only: bool = False) -> DataFrame:
    """One row per document: ``<id_col>, n_tokens, ids, decoded`` (the bytes the ids decode to).

    With ``digests_only`` the last two are ``ids_sha256`` (of the decimal ids joined by spaces) and
    ``decoded_sha256`` instead, which keeps long documents out of the result. ``rank_path`` is a rank file
    the caller's process can open (by default ``byte_bpe_50k.tiktoken`` in ``TOKENIZER_DIR``); its few
    hundred kilobytes are broadcast. NULL and empty texts have no tokens. Repeated rows are encoded
    alike; other columns are ignored.
    """
    path = rank_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    id_type = docs.schema[id_col].dataType.simpleString()
    results = "ids_sha256 string, decoded_sha256 string" if digests_only else "ids array<int>, decoded binary"

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                counts, firsts, seconds = [], [], []
                for text in part.column(1).to_pylist():
                    ids = coder.encode(text)
                    decoded = coder.decode(ids)
                    counts.append(len(ids))
                    firsts.append(hashlib.sha256(" ".join(map(coder.decimals.__getitem__, ids)).encode()).hexdigest() if digests_only else ids)
                    seconds.append(hashlib.sha256(decoded).hexdigest() if digests_only else decoded)
                kinds = (pa.string(), pa.string()) if digests_only else (pa.list_(pa.int32()), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(counts, pa.int64()), pa.array(firsts, kinds[0]), pa.array(seconds, kinds[1])],
                    ["id", "n_tokens", *[r.split()[0] for r in results.split(", ")]])

    return (docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
            .mapInArrow(encoded, f"id {id_type}, n_tokens long, {results}").withColumnRenamed("id", id_col))


def document_token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count and digests of every document's encoding and of its decoded bytes."""
    return encode_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), digests_only=True)
