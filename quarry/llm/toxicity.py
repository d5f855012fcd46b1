"""Toxicity scores from a weighted lexicon, matched in one pass by an Aho-Corasick automaton.

Texts are folded first: lower case, look-alike letters of other scripts to Latin, digits and signs
inside words to the letters they stand for. The lexicon starts from common English insults; words and stems
that labelled documents show to be toxic join it with a weight. Harmless phrases that hold an insult
("trash can") are lexicon entries too and cancel it. The matched weight, total and per word, gives the score.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.labelled import held_out, labelled_sample
from quarry.llm.text import whole_text

INSULTS = ("asshole", "bastard", "bitch", "clown", "creep", "cretin", "crap", "degenerate", "dickhead", "disgusting",
           "dumbass", "filth", "freak", "fuck", "garbage", "idiot", "imbecile", "jerk", "loser", "lowlife", "maggot",
           "moron", "pathetic", "pig", "retard", "scum", "shit", "slut", "stupid", "trash", "vermin", "whore", "worthless")
HARMLESS = ("clown fish", "garbage bag", "garbage can", "garbage collector", "guinea pig", "jerk chicken", "pig iron",
            "sore loser rule", "trash bag", "trash bin", "trash can")
LOOKALIKES = str.maketrans("авекмнорстухіѕјԁɡαεικνορτυχ", "abekmhopctyxisjdgaeikvoptux")
DIGITS = str.maketrans("013457@$", "oieastas")
_MIXED_RUN = re.compile(r"(?<![^\W\d_])[a-z]*+[013457@$][a-z013457@$]*+")
_DISGUISE = re.compile(r"[a-z][013457@$]|[013457@$][a-z]{2}")
#: Word beginnings of these lengths are learned as stems, for any ending; other words are learned whole.
STEMS = (4, 5, 6)


def fold(text: str) -> str:
    """Lower case, with look-alikes and in-word digits replaced; every character keeps its place."""
    lower = text.lower().translate(LOOKALIKES)
    return _MIXED_RUN.sub(lambda run: run[0].translate(DIGITS) if _DISGUISE.search(run[0]) else run[0], lower)


@functools.lru_cache(maxsize=2)
def automaton(lexicon: tuple[tuple[str, float], ...], whole_words: frozenset[str] = frozenset()) -> ahocorasick.Automaton:
    """Finds the lexicon's terms; those among ``whole_words`` count only where the word ends too."""
    found = ahocorasick.Automaton()
    for term, weight in lexicon:
        found.add_word(term, (len(term), weight, term in whole_words))
    found.make_automaton()
    return found


def toxic_weight(text: str, terms: ahocorasick.Automaton) -> tuple[float, int]:
    """Summed weight of the lexicon terms that start a word, and the number of words.

    Of terms that start at the same place the longest counts, so a harmless phrase beats its insult.
    """
    folded = fold(text)
    best: dict[int, tuple[int, float]] = {}
    for end, (length, weight, whole) in terms.iter(folded):
        start = end - length + 1
        if (start == 0 or not folded[start - 1].isalpha()) and not (whole and folded[end + 1:end + 2].isalpha()):
            best[start] = max(best.get(start, (0, 0.0)), (length, weight))
    return sum(weight for _, weight in best.values()), len(text.split())


def learned_terms(sample: DataFrame) -> tuple[dict[str, float], dict[str, float]]:
    """Word stems and whole words that mark toxic documents, with their weights.

    Evidence for a term is the number of different words it follows in toxic and in clean documents, so
    a text copied a thousand times counts once. A term qualifies when that many toxic contexts would
    hardly come up by chance among all terms tested; a stem gives way to a longer one with nearly all of them.
    """
    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = re.findall(r"[^\W\d_]+", fold(text))
                pairs = {(word, xxhash.xxh3_64_intdigest(before) >> 1) for before, word in zip(["", *words], words)}
                found = {(word[:n], False, before) for word, before in pairs for n in STEMS if len(word) >= n}
                found |= {(word, True, before) for word, before in pairs if len(word) not in STEMS}
                terms, whole, befores = zip(*found) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(terms, pa.string()), pa.array(whole, pa.bool_()), pa.array(befores, pa.int64()), pa.array([label] * len(terms), pa.int32())],
                    ["term", "whole", "before", "label"])

    seen = (sample.select("text", "label").mapInArrow(contexts, "term string, whole boolean, before long, label int")
            .groupBy("term", "whole", "before").agg(F.max("label").alias("toxic"), F.min("label").alias("clean"))
            .groupBy("term", "whole").agg(F.sum("toxic").alias("toxic"), F.count_if(F.col("clean") == 0).alias("clean"))
            .where("toxic >= 8 and clean * 50 <= toxic").collect())
    longer: dict[str, int] = {}
    for row in seen:
        if not row.whole:
            longer[row.term[:-1]] = max(longer.get(row.term[:-1], 0), row.toxic)
    weights = {row.term: (row.whole, round(math.log((row.toxic + 0.5) / (row.clean + 0.5)), 3)) for row in seen
               if row.whole or longer.get(row.term, 0) < 0.9 * row.toxic}
    return tuple({term: weight for term, (whole, weight) in weights.items() if whole == kind} for kind in (False, True))


def fit_logistic(values: np.ndarray, labels: np.ndarray, steps: int = 30) -> np.ndarray:
    """Coefficients of a logistic regression with a small ridge penalty, by Newton's method."""
    inputs = np.column_stack([np.ones(len(values)), values])
    weights = np.zeros(inputs.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(curve, inputs.T @ (labels - chance) - 0.1 * weights)
    return weights


def _inputs(weight: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.column_stack([np.minimum(weight, 3), np.log1p(1000 * weight / (words + 20))])


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   sample_rows: int = 12_000) -> DataFrame:
    """One row per document: ``<id_col>, held_out, score, predicted``.

    ``score`` is the estimated chance that the document's ``toxic`` label is 1, from its whole text alone,
    and ``predicted`` is 1 from 0.5 on. Terms and the score's scale are learned from at most
    ``sample_rows`` labelled documents, none held out; without both classes among them the
    insults alone decide. NULL texts count as empty. Repeated rows score alike; other columns are ignored; an
    empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"))
    sample = labelled_sample(texts, labels, "toxic", sample_rows)
    stems, words = learned_terms(sample)
    lexicon = tuple({**stems, **words, **{term: 4.0 for term in INSULTS}, **{phrase: 0.0 for phrase in HARMLESS}}.items())
    whole_words = frozenset(words).difference(INSULTS)

    def weighed(frame: DataFrame, name: str, kind: str) -> DataFrame:
        def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            terms = automaton(lexicon, whole_words)
            for batch in batches:
                for start in range(0, batch.num_rows, 512):
                    part = batch.slice(start, 512)
                    found = [toxic_weight(text, terms) for text in part.column(1).to_pylist()]
                    yield pa.RecordBatch.from_arrays([part.column(0), pa.array([f[0] for f in found], pa.float64()), pa.array([f[1] for f in found], pa.int64())],
                                                     [name, "weight", "words"])
        return frame.select(name, "text").mapInArrow(matched, f"{name} {kind}, weight double, words long")

    known = weighed(sample, "label", "int").toPandas()
    target = known["label"].to_numpy(float)
    scale = (fit_logistic(_inputs(known["weight"].to_numpy(), known["words"].to_numpy()), target)
             if len(set(target)) == 2 else np.array([-3.0, 2.0, 0.0]))
    total = (F.lit(float(scale[0])) + F.least("weight", F.lit(3.0)) * float(scale[1])
             + F.log1p(F.col("weight") * 1000 / (F.col("words") + 20)) * float(scale[2]))
    return (weighed(texts, "doc_id", texts.schema["doc_id"].dataType.simpleString())
            .withColumn("score", 1 / (1 + F.exp(-total)))
            .select(F.col("doc_id").alias(id_col), held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return score_toxicity(*(spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("documents", "labels")))
