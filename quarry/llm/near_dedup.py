"""Near-duplicate documents by MinHash bands, odd sketches and an exact check on full shingle sets.

1. Each document's distinct word shingles give MinHash samples. Groups of samples (bands) are bucket
   keys; all samples are also folded into an odd sketch, a bitmap in which each flips one bit.
2. Documents with the same set stand for each other. Buckets link the others to their smallest member,
   and the components of those links are the candidate groups: every similar pair lies in one.
3. A group is cut into blocks of bounded size and each pair of blocks is one task. There the population
   count of two sketches' XOR estimates how many samples differ; only pairs that can reach the threshold,
   and are not yet connected, are counted on their full sets.
4. Confirmed links are joined into components once more.

No bucket or group is ever collected whole, and no pair of documents leaves a task unless it is a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.shingles import WordHashes, mixed, shingle_set
from quarry.llm.text import whole_text
from quarry.operators.graph import link_components
from quarry.session import checkpoint_dir

SAMPLES, BANDS, BAND_ROWS, SKETCH_BITS = 256, 48, 7, 1024
_RANDOM = np.random.default_rng(20_011)
_FACTORS = _RANDOM.integers(0, 2 ** 31, SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_BAND_SAMPLES = np.stack([_RANDOM.choice(SAMPLES, BAND_ROWS, replace=False) for _ in range(BANDS)])
_SALTS = mixed(np.arange(1, SAMPLES + 1, dtype=np.uint64))
#: How far below the threshold an estimate may lie before a pair is ruled out: six standard deviations.
MARGIN = 0.15


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The smallest of the shingles' hashes under each of ``SAMPLES`` hash functions."""
    small = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(SAMPLES, 2 ** 32 - 1, np.uint32)
    for start in range(0, len(small), 2048):
        lowest = np.minimum(lowest, (small[start:start + 2048, None] * _FACTORS).min(axis=0))
    return lowest


def band_keys(samples: np.ndarray) -> np.ndarray:
    keys = _SALTS[:BANDS].copy()
    for column in samples[_BAND_SAMPLES].T.astype(np.uint64):
        keys = mixed(keys + column)
    return keys


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Parity bitmap of the samples: equal samples of two documents cancel out in the XOR."""
    bits = (mixed(samples.astype(np.uint64) + _SALTS) % np.uint64(SKETCH_BITS)).astype(np.int64)
    return np.packbits((np.bincount(bits, minlength=SKETCH_BITS) & 1).astype(np.uint8)).view(np.uint64)


def most_differing_bits(similarity: float) -> int:
    """The largest XOR population count expected of two sketches at this similarity."""
    differing = 2 * SAMPLES * (1 - similarity)
    return int(np.ceil(SKETCH_BITS / 2 * (1 - np.exp(-2 * differing / SKETCH_BITS))))


def linked_in_block(sets: list[np.ndarray], sketches: np.ndarray, sides: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar documents of one task; ``sides`` tells two blocks apart.

    Within one block (all sides equal) every pair counts, otherwise only pairs across the two.
    """
    limit = most_differing_bits(percent / 100 - MARGIN)
    sizes = np.array([len(s) for s in sets])
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.split(ids, np.cumsum(sizes)[:-1])
    marked = np.zeros(ids.max() + 1, bool)
    group = np.arange(len(sets))
    one_block = (sides == sides[0]).all()
    links = []
    for i in range(len(sets) - 1):
        rest = slice(i + 1, None)
        open_pairs = (group[rest] != group[i]) & (np.minimum(sizes[rest], sizes[i]) * 100 >= percent * np.maximum(sizes[rest], sizes[i]))
        if not one_block:
            open_pairs &= sides[rest] != sides[i]
        others = np.flatnonzero(open_pairs) + i + 1
        if not len(others):
            continue
        differing = np.bitwise_count(sketches[others] ^ sketches[i]).sum(axis=1, dtype=np.int64)
        order = np.argsort(differing, kind="stable")
        marked[own[i]] = True
        for j in others[order[:np.searchsorted(differing[order], limit, "right")]]:
            if group[j] != group[i]:
                shared = np.count_nonzero(marked[own[j]])
                if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                    links.append((i, int(j)))
                    group[group == group[j]] = group[i]
        marked[own[i]] = False
    return links


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80,
                    block_docs: int = 1000, block_shingles: int = 1_000_000) -> DataFrame:
    """One row per document: ``<id_col>, n_shingles, component_id, kept``.

    Documents are linked when their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``percent`` / 100; ``component_id`` is the smallest id reachable over links and that document is
    ``kept``. Words end at ASCII white space, A-Z equals a-z, and a text under ``width`` words is one
    shingle. NULL, empty and blank texts have no shingles and are linked with nothing. Ids are integers,
    unique and not NULL; rows that repeat an id are linked like any copies. Other columns are ignored and
    an empty table gives an empty result. A pair at the threshold exactly shares no bucket, and can so be
    missed, with a probability of about one in 10,000; more similar pairs with far less.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), whole_text(text_col).alias("text"))

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                rows = []
                for text in part.column(1).to_pylist():
                    shingles = shingle_set(hashes.of(text), width)
                    if len(shingles):
                        samples = minhash(shingles)
                        rows.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()),
                                     band_keys(samples).view(np.int64), odd_sketch(samples).tobytes()))
                    else:
                        rows.append((0, None, None, None))
                kinds = (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                    ["id", "n_shingles", "set_id", "keys", "sketch"])

    signatures = texts.mapInArrow(
        signed, "id long, n_shingles long, set_id binary, keys array<long>, sketch binary").checkpoint()
    firsts = signatures.where("set_id is not null").groupBy("set_id").agg(F.min("id").alias("first")).checkpoint()
    distinct = signatures.join(firsts.select(F.col("first").alias("id")), "id", "left_semi")

    banded = distinct.select("id", F.explode("keys").alias("key"))
    shared = banded.groupBy("key").agg(F.min("id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n").checkpoint()
    groups = link_components(banded.join(shared, "key").select(F.col("id").alias("a"), "b")).checkpoint()

    members = groups.join(distinct.select(F.col("id").alias("node"), "n_shingles", "sketch"), "node")
    blocks = (members.groupBy("component")
              .agg(F.ceil(F.greatest(F.count(F.lit(1)) / block_docs, F.sum("n_shingles") / block_shingles)).cast("int").alias("blocks")))
    mine = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    tasks = (members.join(blocks, "component").withColumnRenamed("node", "id").withColumn("mine", mine)
             .select("id", "component", "sketch", "mine", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("id", "component", "sketch", "mine", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high")))

    def compared(table: pa.Table) -> pa.Table:
        hashes = WordHashes()
        sets = [shingle_set(hashes.of(t), width) for t in table["text"].to_pylist()]
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(len(sets), -1)
        sides = table["mine"].to_numpy()
        both = table["low"][0].as_py() != table["high"][0].as_py()
        links = [] if both and (sides == sides[0]).all() else linked_in_block(sets, sketches, sides, percent)
        ids = table["id"].to_numpy()
        return pa.table({"a": pa.array([ids[i] for i, _ in links], pa.int64()), "b": pa.array([ids[j] for _, j in links], pa.int64())})

    similar = (tasks.join(texts, "id").groupBy("component", "low", "high").applyInArrow(compared, "a long, b long").checkpoint())
    linked = link_components(similar)
    classes = (firsts.join(linked, F.col("first") == F.col("node"), "left")
               .select("set_id", F.coalesce("component", "first").alias("component_id")).checkpoint())
    return (signatures.select("id", "n_shingles", "set_id").join(classes, "set_id", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles agree by 80% or more."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"), width=4)
