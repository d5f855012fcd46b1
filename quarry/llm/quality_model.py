"""Text quality as a generalised additive model with pairwise interactions.

A text is described by a few shape measures. Each measure, and each of a few pairs, has a lookup table
over its bins; the score is the logistic of the tables' sum. The tables are learned by cyclic boosting:
round after round, every measure in turn gets a shallow tree fitted to what the others leave unexplained,
added to its table. The result can be read measure by measure, and scoring is table look-ups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from quarry.llm.labelled import held_out, labelled_sample
from quarry.llm.shingles import WordHashes, mixed
from quarry.llm.text import whole_text

MEASURES = ("words", "word_length", "capitals", "digits", "symbols", "exclamations", "stops", "bars",
            "distinct_words", "repeated_runs", "stutters", "repeated_lines", "line_words")

#: Documents that score at least this much are good enough.
ACCEPTED = 0.3


def measure(text: str, hashes: WordHashes) -> list[float]:
    """The values of ``MEASURES`` for one whole text; an empty text has zeros."""
    raw = text.encode("utf-8")
    words = hashes.of(text)
    count = len(words)
    if not count:
        return [0.0] * len(MEASURES)
    bytes_of = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    solid = max(int(bytes_of.sum() - bytes_of[9:14].sum() - bytes_of[32]), 1)
    share = lambda characters: float(bytes_of[list(characters)].sum()) / solid
    lines = [line for line in raw.split(b"\n") if line.strip()]
    runs = mixed(words[:-2] + mixed(words[1:-1] + mixed(words[2:]))) if count > 2 else words
    return [
        float(np.log1p(count)), solid / count, share(range(65, 91)), share(range(48, 58)), share(b"#*$%&<>@^~_="),
        share(b"!"), share(b".,;:?"), share(b"|"), len(np.unique(words)) / count ** 0.8,
        1 - len(np.unique(runs)) / len(runs), float((words[1:] == words[:-1]).mean()) if count > 1 else 0.0,
        1 - len(set(lines)) / len(lines), float(np.log1p(count / len(lines))),
    ]


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables; ``pairs`` maps two measures to a table over both their bins."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, values: np.ndarray) -> np.ndarray:
        bins = [np.searchsorted(e, values[:, i], "right") for i, e in enumerate(self.edges)]
        total = self.base + sum(table[b] for table, b in zip(self.tables, bins))
        for (i, j), table in self.pairs.items():
            total = total + table[bins[i], bins[j]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _best_cut(slope: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best split of neighbouring bins (0: none)."""
    if len(slope) < 2:
        return 0.0, 0
    left, left_w = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
    right, right_w = slope.sum() - left, weight.sum() - left_w
    gain = left ** 2 / (left_w + 1) + right ** 2 / (right_w + 1) - slope.sum() ** 2 / (weight.sum() + 1)
    at = int(np.argmax(gain))
    return float(gain[at]), at + 1


def _shallow_tree(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Newton steps of a tree of depth two over a measure's bins."""
    step = np.zeros(len(slope))
    _, middle = _best_cut(slope, weight)
    for start, end in ((0, middle), (middle, len(slope))):
        _, cut = _best_cut(slope[start:end], weight[start:end])
        for a, b in ((start, start + cut), (start + cut, end)):
            if b > a:
                step[a:b] = slope[a:b].sum() / (weight[a:b].sum() + 1)
    return step


def fit(values: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.2, bins: int = 32, pairs: int = 5) -> AdditiveModel:
    """Cyclic boosting: first every measure's table, then those of the ``pairs`` most useful pairs.

    With one class only, or no rows at all, the model gives that class's share (a half without rows).
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if len(column) else np.zeros(0) for column in values.T]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, [np.zeros(len(e) + 1) for e in edges])
    if len(set(labels.tolist())) < 2:
        return model
    binned = [np.searchsorted(e, values[:, i], "right") for i, e in enumerate(edges)]
    total = np.full(len(labels), model.base)

    def pull() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    for _ in range(rounds):
        for table, own in zip(model.tables, binned):
            slope, weight = pull()
            step = rate * _shallow_tree(np.bincount(own, slope, len(table)), np.bincount(own, weight, len(table)))
            table += step
            total += step[own]

    def corner(i: int, j: int) -> tuple[float, np.ndarray]:
        """Gain and Newton steps of a tree that splits ``i``, then ``j`` on either side."""
        shape = (len(model.tables[i]), len(model.tables[j]))
        cell = binned[i] * shape[1] + binned[j]
        slope, weight = (np.bincount(cell, x, shape[0] * shape[1]).reshape(shape) for x in pull())
        _, middle = _best_cut(slope.sum(1), weight.sum(1))
        step, gain = np.zeros(shape), 0.0
        for side in (slice(0, middle), slice(middle, None)):
            s, w = slope[side].sum(0), weight[side].sum(0)
            found, cut = _best_cut(s, w)
            gain += found
            step[side, :cut] = s[:cut].sum() / (w[:cut].sum() + 1)
            step[side, cut:] = s[cut:].sum() / (w[cut:].sum() + 1)
        return gain, step

    every = [(i, j) for i in range(len(edges)) for j in range(i + 1, len(edges))]
    for i, j in sorted(every, key=lambda pair: -corner(*pair)[0])[:pairs]:
        model.pairs[i, j] = np.zeros((len(model.tables[i]), len(model.tables[j])))
    for _ in range(rounds // 3):
        for (i, j), table in model.pairs.items():
            step = rate * corner(i, j)[1]
            table += step
            total += step[binned[i], binned[j]]
    return model


def measured(docs: DataFrame, text_col: str, keep: list[str], out: StructField, value: Callable[[np.ndarray], np.ndarray | list]) -> DataFrame:
    """The ``keep`` columns and ``out``: the ``value`` of the texts' measures, of which each text has one row."""
    names = [*keep, out.name]

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                values = np.array([measure(text or "", hashes) for text in part.column(text_col).to_pylist()])
                yield pa.RecordBatch.from_arrays([*map(part.column, keep), pa.array(value(values))], names)

    return docs.mapInArrow(described, StructType([*(docs.schema[name] for name in keep), out]))


def fitted(texts: DataFrame, labels: DataFrame, sample_rows: int) -> AdditiveModel:
    """The model learned from at most ``sample_rows`` labelled documents of ``doc_id, text``, none of them held out."""
    sample = labelled_sample(texts, labels, "quality", sample_rows)
    rows = measured(sample, "text", ["label"], StructField("measures", ArrayType(DoubleType())), list).toPandas()
    return fit(np.array(rows["measures"].tolist(), float).reshape(-1, len(MEASURES)), rows["label"].to_numpy(float))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  sample_rows: int = 20_000) -> DataFrame:
    """One row per document: ``<id_col>, held_out, score, predicted``.

    ``score`` is the estimated chance that a document's ``quality`` label is 1, from its whole text alone,
    and ``predicted`` is 1 from ``ACCEPTED`` on. The model is fitted on at most ``sample_rows`` labelled documents,
    none of them held out; without usable labels every score is the same. NULL texts count as
    empty and get a score too. Repeated rows score alike; other columns are ignored; an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"))
    model = docs.sparkSession.sparkContext.broadcast(fitted(texts, labels, sample_rows))
    return (measured(texts, "text", ["doc_id"], StructField("score", DoubleType()), lambda values: model.value.score(values))
            .select(F.col("doc_id").alias(id_col), held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= ACCEPTED).cast("int").alias("predicted")))


def good_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   sample_rows: int = 20_000) -> DataFrame:
    """The rows of ``docs`` that ``score_quality`` accepts, with all their columns.

    The texts pass through the scoring tasks and are not shuffled. NULL and empty texts, repeated rows and an
    empty table are treated as there; a column named ``__score`` must not exist.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"))
    model = docs.sparkSession.sparkContext.broadcast(fitted(texts, labels, sample_rows))
    scored = measured(docs, text_col, docs.columns, StructField("__score", DoubleType()), lambda values: model.value.score(values))
    return scored.where(F.col("__score") >= ACCEPTED).drop("__score")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return score_quality(*(spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("documents", "labels")))
