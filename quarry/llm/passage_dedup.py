"""Removing passages that repeat across or within documents, by hashing lines and parts of lines.

Lines are cut further at words chosen by their own hashes, about nine words apart, so a passage falls
into the same units wherever it stands, also in the middle of a line. Unit digests are grouped over the
whole corpus, the earliest occurrence (smallest document, then position) keeps its text, and all
others are removed where enough of them follow each other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.marks import marked, opened, packed_map, slot_of, slots
from quarry.llm.shingles import WordHashes, mixed
from quarry.llm.text import whole_text
from quarry.session import checkpoint_dir

#: A unit starts at a word whose hash is the smallest within this many words on either side.
REACH = 4
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_STEP = np.uint64(0x9E3779B97F4A7C15)


def unit_starts(words: np.ndarray, lines: list[int]) -> np.ndarray:
    """Word indexes at which the text's units start: line starts and local minima of the word hashes."""
    if not len(words):
        return np.zeros(0, np.int64)
    cut = np.zeros(len(words) + 1, bool)
    cut[lines] = True
    lowest = np.ones(len(words), bool)
    for by in range(1, REACH + 1):
        lowest[by:] &= words[by:] < words[:-by]
        lowest[:-by] &= words[:-by] < words[by:]
        lowest[:by] = lowest[-by:] = False
    return np.flatnonzero(cut[:-1] | lowest)


def unit_digests(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit digests of every unit; the order of its words counts."""
    lengths = np.diff(np.append(starts, len(words)))
    place = (np.arange(len(words)) - np.repeat(starts, lengths)).astype(np.uint64) * _STEP
    return tuple(np.add.reduceat(mixed(words + place + np.uint64(salt)), starts).view(np.int64) for salt in (1, 2))


def seen_before(digests: np.ndarray) -> np.ndarray:
    """Whether each digest also stands at an earlier place of the array."""
    again = np.ones(len(digests), bool)
    again[np.unique(digests, return_index=True)[1]] = False
    return again


def without_spans(text: str, units: list[tuple[int, int, int]], min_words: int) -> tuple[str, list[dict]]:
    """The text without its repeated passages, and their character spans in the original.

    ``units`` are (first word, words, document that keeps the text); neighbours join into passages, and
    those under ``min_words`` stay.
    """
    passages: list[list] = []
    for first, count, source in sorted(units):
        if passages and passages[-1][1] == first:
            passages[-1][1] += count
            passages[-1][2].add(source)
        else:
            passages.append([first, first + count, {source}])
    passages = [p for p in passages if p[1] - p[0] >= min_words]
    if not passages:
        return text, []
    places = [word.span() for word in _WORD.finditer(text)]
    kept, spans, at = [], [], 0
    for first, end, sources in passages:
        start, stop = places[first][0], places[end][0] if end < len(places) else len(text)
        kept.append(text[at:start])
        spans.append({"start": start, "end": stop, "words": end - first, "source_ids": sorted(sources)})
        at = stop
    return "".join([*kept, text[at:]]), spans


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 25) -> DataFrame:
    """One row per document: ``<id_col>, text, removed_words, removed``.

    ``removed`` lists the passages taken out, as character offsets in the original text with their word
    counts and the documents that keep them. A passage is a run of at least ``min_words`` words in units
    whose earliest occurrence is in another document or earlier in the same one; up to a unit at either end of a longer repeat can stay. White space and the case of A-Z do not matter. NULL texts
    become empty; texts without repeats are unchanged. Ids are integers, unique and not NULL; rows that repeat an id count as one document and lose
    nothing to each other. Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), whole_text(text_col).alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch], repeats: Broadcast | None = None) -> Iterator[pa.RecordBatch]:
        """The texts' units; with a map of ``repeats``, only those that it marks."""
        hashes, repeated = WordHashes(), opened(repeats.value) if repeats else None
        for batch in batches:
            for begin in range(0, batch.num_rows, 512):
                part = batch.slice(begin, 512)
                rows, firsts, counts, ones, twos, again = [], [], [], [], [], []
                for row, text in enumerate(part.column(1).to_pylist()):
                    words, lines = hashes.by_line(text)
                    starts = unit_starts(words, lines)
                    if len(starts):
                        one, two = unit_digests(words, starts)
                        use = marked(repeated, slots(one.view(np.uint64))) if repeats else slice(None)
                        firsts.append(starts[use])
                        rows.append(np.full(len(firsts[-1]), row))
                        counts.append(np.diff(np.append(starts, len(words)))[use])
                        ones.append(one[use])
                        twos.append(two[use])
                        again.append(seen_before(one)[use])
                if rows:
                    numbers = [pa.array(np.concatenate(c), pa.int64()) for c in (firsts, counts, ones, twos)]
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).take(pa.array(np.concatenate(rows))), *numbers, pa.array(np.concatenate(again))],
                        ["id", "first", "words", "one", "two", "again"])

    unit = "id long, first long, words long, one long, two long, again boolean"
    earliest = (texts.mapInArrow(hashed, unit).groupBy("one", "two")
                .agg(F.min("id").alias("source"), F.count(F.lit(1)).alias("n"))
                .where("n > 1").drop("n").checkpoint())
    repeats = docs.sparkSession.sparkContext.broadcast(packed_map(earliest, slot_of(F.col("one"))))
    repeated = (texts.mapInArrow(lambda batches: hashed(batches, repeats), unit).join(earliest, ["one", "two"]).where("id <> source or again")
                .groupBy("id").agg(F.collect_list(F.struct("first", "words", "source")).alias("units")))

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("words", pa.int64()), ("source_ids", pa.list_(pa.int64()))])
        for batch in batches:
            for begin in range(0, batch.num_rows, 512):
                part = batch.slice(begin, 512)
                results = [without_spans(text, [tuple(u.values()) for u in units or ()], min_words)
                           for text, units in zip(part.column(1).to_pylist(), part.column(2).to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([r[0] for r in results], pa.string()),
                     pa.array([sum(s["words"] for s in r[1]) for r in results], pa.int64()),
                     pa.array([r[1] for r in results], pa.list_(span))], ["id", "text", "removed_words", "removed"])

    schema = "id long, text string, removed_words long, removed array<struct<start:long,end:long,words:long,source_ids:array<long>>>"
    return (texts.join(repeated, "id", "left").select("id", "text", "units").mapInArrow(cleaned, schema)
            .withColumnRenamed("id", id_col))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the passages that stand earlier in the corpus."""
    return remove_repeated_passages(spark.read.parquet(f"{source_dir}/documents.parquet"))
