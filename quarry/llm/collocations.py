"""Phrases whose words stand together far more often than apart, by dynamic itemset counting.

Texts are split into words once. Words that reach the threshold get numbers, and the texts are kept as these
numbers: a phrase with a rarer word can't reach it. Counting then compares, moves and adds up numbers only, and the
phrases found are spelled at the end.

The corpus is dealt into shards that are scanned in turn, round and round. Pairs of words are counted from
the start. A longer phrase becomes active once both phrases one word shorter have reached the threshold,
in the middle of a round if need be, and is counted until it has met every shard once. Phrases that end
their round below the threshold are forgotten. So counts of all lengths are in progress in one scan.

Which phrases have reached the threshold is passed to the next scan as a bitmap of fixed size with one bit
per hash. Hashes that share a bit make a phrase active too early, which costs time and changes no
count: a scan counts exactly what the bitmap of this visit admits and that of the last visit to the same shard did not.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.marks import MAP_BITS, marked, opened, packed_map, slots
from quarry.llm.numbering import numbered
from quarry.llm.shingles import mixed
from quarry.llm.text import whole_text
from quarry.session import checkpoint_dir, remove_own_path

#: Texts are numbered and counted in chunks of about this many words, which bounds a worker's memory.
CHUNK_WORDS = 1_000_000
#: A-Z to lower case, tabs to spaces, and every character that ends a piece to a full stop.
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"." * 9)
_COUNTS = "lang string, size int, phrase string, slot int, n long"
_CHUNK = "ids binary, words binary, word_langs binary, langs array<string>, chunk string, shard int"
_CHUNK_ARROW = pa.schema([("ids", pa.binary()), ("words", pa.binary()), ("word_langs", pa.binary()), ("langs", pa.list_(pa.string())),
                          ("chunk", pa.string()), ("shard", pa.int32())])
#: A phrase of up to four words: two word numbers in each long, 0 after the last word.
_NUMBER_COUNTS = "head long, tail long, slot int, n long"


def words_in(text: bytes, most: int = 4_000_000) -> Iterator[list[bytes]]:
    """The text's words in order, a few megabytes at a time, with a full stop between pieces."""
    text = text.translate(_FOLD)
    start = 0
    while start < len(text):
        end = text.find(b".", start + most)
        end = len(text) if end < 0 else end
        yield text[start:end].replace(b".", b" . ").split()
        start = end


class Chunk:
    """Words of many texts as numbers; the same word of two languages has two numbers. 0 ends a piece."""

    def __init__(self):
        self.words, self.langs, self.numbers = [b"."], [0], {}
        self.texts: list[np.ndarray] = []
        self.size = 0

    def add(self, lang: str, words: list[bytes]) -> None:
        number, known = self.numbers.setdefault(lang, (len(self.numbers), {b".": 0}))
        new = set(words).difference(known)
        known.update(zip(new, range(len(self.words), len(self.words) + len(new))))
        self.words += new
        self.langs += [number] * len(new)
        text = np.fromiter(map(known.__getitem__, words), np.int32, len(words))
        self.texts += [text, np.zeros(1, np.int32)]
        self.size += np.count_nonzero(text)

    def packed(self, shard: int) -> pa.RecordBatch:
        """One row that ``phrase_counts`` reads; no word holds a line break."""
        return pa.RecordBatch.from_pylist([{
            "ids": np.concatenate(self.texts).tobytes(), "words": b"\n".join(self.words),
            "word_langs": np.array(self.langs, np.int32).tobytes(), "langs": list(self.numbers),
            "chunk": uuid.uuid4().hex, "shard": shard}], _CHUNK_ARROW)


def numbered_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of each shard's texts, from rows of ``lang, text, shard``."""
    chunks: dict[int, Chunk] = {}
    for batch in batches:
        for lang, text, shard in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
            for words in words_in(text.as_py()):
                chunk = chunks.setdefault(shard, Chunk())
                chunk.add(lang, words)
                if chunk.size >= CHUNK_WORDS:
                    yield chunks.pop(shard).packed(shard)
    for shard, chunk in chunks.items():
        yield chunk.packed(shard)


def phrase_counts(chunk: dict, longest: int, now: np.ndarray, before: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Counts of the chunk's phrases, spelled, that the map ``now`` makes active and ``before`` did not.

    Without ``before`` the shard is met for the first time, and its words are counted too.
    """
    ids = np.frombuffer(chunk["ids"], np.int32)
    words, word_langs = chunk["words"].split(b"\n"), np.frombuffer(chunk["word_langs"], np.int32)
    hashes = _phrase_hashes(_word_hashes(chunk, words, word_langs)[ids], longest)
    active = _newly_active(ids, hashes, now, before, marked_words=True)
    spelling, langs = pa.array(words, pa.binary()).cast(pa.string()), pa.array(chunk["langs"], pa.string())
    if before is None:
        per_lang = np.bincount(word_langs[ids[ids > 0]], minlength=len(langs))
        yield _batch(langs, 0, pa.array([""] * len(langs)), np.zeros(len(langs)), per_lang)
        active = [ids > 0, *active]
    for size, places in enumerate(active, longest + 1 - len(active)):
        if places.any():
            at, n = _distinct(ids, hashes[size - 1], size, places)
            parts = [spelling.take(pa.array(ids[at + i])) for i in range(size)]
            yield _batch(langs.take(pa.array(word_langs[ids[at]])), size, pc.binary_join_element_wise(*parts, " "), slots(hashes[size - 1][at]), n)


def number_counts(ids: np.ndarray, longest: int, now: np.ndarray, before: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """The same counts for phrases of two words and more, from the numbers of frequent words; 0 stands for anything else.

    The slot is -1 for the longest phrases, which no other phrase waits for.
    """
    hashes = _phrase_hashes(mixed(ids.astype(np.uint64)), longest)
    for size, places in enumerate(_newly_active(ids, hashes, now, before), 2):
        if places.any():
            at, n = _distinct(ids, hashes[size - 1], size, places)
            numbers = [ids[at + i].astype(np.int64) if i < size else np.zeros(len(at), np.int64) for i in range(4)]
            slot = slots(hashes[size - 1][at]) if size < longest else np.full(len(at), -1)
            yield pa.RecordBatch.from_arrays([pa.array(numbers[0] << 32 | numbers[1]), pa.array(numbers[2] << 32 | numbers[3]),
                                              pa.array(slot.astype(np.int32)), pa.array(n.astype(np.int64))], ["head", "tail", "slot", "n"])


def _word_hashes(chunk: dict, words: list[bytes], word_langs: np.ndarray) -> np.ndarray:
    seeds = [xxhash.xxh3_64_intdigest(lang.encode()) for lang in chunk["langs"]]
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words, map(seeds.__getitem__, word_langs.tolist())), np.uint64, len(words))


def _phrase_hashes(own: np.ndarray, longest: int) -> list[np.ndarray]:
    """For 1, 2, ... words: the hash of the phrase at each place, which depends on the words' order."""
    hashes = [own]
    for size in range(2, longest + 1):
        hashes.append(mixed(hashes[-1][:-1] * np.uint64(3) + own[size - 1:]))
    return hashes


def _newly_active(ids: np.ndarray, hashes: list[np.ndarray], now: np.ndarray, before: np.ndarray | None,
                  marked_words: bool = False) -> list[np.ndarray]:
    active = _active(ids, hashes, now, marked_words)
    if before is None:
        return active
    return [new & ~old for new, old in zip(active, _active(ids, hashes, before, marked_words))]


def _active(ids: np.ndarray, hashes: list[np.ndarray], frequent: np.ndarray, marked_words: bool) -> list[np.ndarray]:
    """For 2, 3, ... words: whether the phrase at each place has two frequent phrases one word shorter.

    Unless ``marked_words`` says that the map marks frequent words too, all words are frequent.
    """
    found, whole = [], ids > 0
    for size, own in enumerate(hashes[:-1], 1):
        known = whole & marked(frequent, slots(own)) if size > 1 or marked_words else whole
        whole = known[:-1] & known[1:]
        found.append(whole)
    return found


def _distinct(ids: np.ndarray, hashes: np.ndarray, size: int, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place of each different phrase, and how often it occurs.

    Equal phrases are neighbours in the order of their hashes. Should two phrases share a hash, one can come up
    in several parts, each with its own count.
    """
    at = np.flatnonzero(places)
    at = at[np.argsort(hashes[at])]
    first = np.zeros(len(at), bool)
    first[0] = True
    for i in range(size):
        word = ids[at + i]
        first[1:] |= word[1:] != word[:-1]
    starts = np.flatnonzero(first)
    return at[starts], np.diff(starts, append=len(at))


def _batch(langs: pa.Array, size: int, phrases: pa.Array, places: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([langs, pa.array(np.full(len(n), size, np.int32)), phrases, pa.array(places.astype(np.int32)),
                                       pa.array(n.astype(np.int64))], ["lang", "size", "phrase", "slot", "n"])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield batch.slice(row, 1).to_pylist()[0]


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    nothing = np.zeros(1 << MAP_BITS - 3, np.uint8)
    for chunk in _chunks(batches):
        yield from phrase_counts(chunk, 1, nothing, None)


def _renumbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks with the corpus's word numbers in place of their own, from rows of ``ids, found, shard``."""
    for batch in batches:
        for ids, found, shard in zip(*batch.columns):
            ids = np.frombuffer(ids.as_buffer(), np.int32)
            place, number = (part.to_numpy() for part in found.values.flatten())
            numbers = np.zeros(ids.max() + 1, np.int32)
            numbers[place] = number
            yield pa.RecordBatch.from_arrays([pa.array([numbers[ids].tobytes()], pa.binary()), pa.array([shard.as_py()], pa.int32())],
                                             ["ids", "shard"])


def _with_word_numbers(texts: DataFrame, words: DataFrame) -> DataFrame:
    """``ids, shard`` of every chunk that holds a word of ``words``, in the numbers given there."""
    frequent = texts.sparkSession.sparkContext.broadcast(packed_map(words, F.col("slot")))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = opened(frequent.value)
        for chunk in _chunks(batches):
            spelled, word_langs = chunk["words"].split(b"\n"), np.frombuffer(chunk["word_langs"], np.int32)
            at = np.flatnonzero(marked(bitmap, slots(_word_hashes(chunk, spelled, word_langs))))
            at = pa.array(at[at > 0].astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                pa.array([chunk["chunk"]] * len(at), pa.string()), pa.array(chunk["langs"], pa.string()).take(pa.array(word_langs).take(at)),
                pa.array(spelled, pa.binary()).take(at).cast(pa.string()), at], ["chunk", "lang", "phrase", "place"])

    found = (texts.select("words", "word_langs", "langs", "chunk").mapInArrow(places, "chunk string, lang string, phrase string, place int")
             .join(words.select("lang", "phrase", "number"), ["lang", "phrase"])
             .groupBy("chunk").agg(F.collect_list(F.struct("place", "number")).alias("found")))
    return texts.select("chunk", "ids", "shard").join(found, "chunk").select("ids", "found", "shard").mapInArrow(_renumbered, "ids binary, shard int")


def _spelled(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``lang, size, phrase, n`` from rows of ``head, tail, n``."""
    for i, (pair, shift) in enumerate([("head", 32), ("head", 0), ("tail", 32), ("tail", 0)]):
        number = F.shiftright(pair, shift).bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")
        spelling = words.select(F.col("number").alias(f"number{i}"), F.col("phrase").alias(f"word{i}"), *([] if i else ["lang"]))
        phrases = phrases.withColumn(f"number{i}", number).join(spelling, f"number{i}", "left" if i > 1 else "inner")
    size = F.lit(2) + F.col("word2").isNotNull().cast("int") + F.col("word3").isNotNull().cast("int")
    return phrases.select("lang", size.alias("size"), F.concat_ws(" ", "word0", "word1", "word2", "word3").alias("phrase"), "n")


def frequent_phrases(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", longest: int = 4, at_least: int = 30,
                     shards: int = 2) -> DataFrame:
    """``lang, size, phrase, n``: every phrase of up to ``longest`` (at most 4) words that occurs ``at_least`` times.

    A row of size 0 per language has the number of all its words. Counts are exact, overlaps included.
    """
    spark = docs.sparkSession
    folder = f"{checkpoint_dir(spark)}/phrases-{uuid.uuid4().hex}"

    def stored(chunks: DataFrame, name: str, schema: str) -> DataFrame:
        # small row groups, since a reader holds a whole one
        (chunks.write.partitionBy("shard").option("compression", "zstd").option("parquet.block.size", 16 << 20)
         .parquet(f"{folder}/{name}"))
        return spark.read.schema(schema).parquet(f"{folder}/{name}")

    texts = stored(docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), whole_text(text_col).cast("binary").alias("text"),
                               (F.monotonically_increasing_id() % shards).cast("int").alias("shard"))
                   .mapInArrow(numbered_texts, _CHUNK), "texts", _CHUNK)
    (texts.drop("shard").mapInArrow(_word_counts, _COUNTS).groupBy("lang", "size", "phrase", "slot").agg(F.sum("n").alias("n"))
     .where((F.col("n") >= at_least) | (F.col("size") == 0)).write.parquet(f"{folder}/words"))
    counted = spark.read.parquet(f"{folder}/words")
    words = numbered(counted.where("size = 1"), ["lang", "phrase"], "number")[0].withColumn("number", (F.col("number") + 1).cast("int"))
    corpus = stored(_with_word_numbers(texts, words), "numbers", "ids binary, shard int")
    remove_own_path(spark, f"{folder}/texts")

    def scan(shard: int, now: Broadcast, before: Broadcast | None) -> DataFrame:
        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            maps = [opened(m.value) if m else None for m in (now, before)]
            for batch in batches:
                for ids in batch.column(0):
                    yield from number_counts(np.frombuffer(ids.as_buffer(), np.int32), longest, *maps)

        return corpus.where(F.col("shard") == shard).drop("shard").mapInArrow(found, _NUMBER_COUNTS)

    totals = spark.createDataFrame([], f"{_NUMBER_COUNTS}, since int")
    marks = [packed_map(totals, F.col("slot"))]
    maps = [spark.sparkContext.broadcast(marks[0])]
    for step in itertools.count():
        found = scan(step % shards, maps[step], maps[step - shards] if step >= shards else None)
        in_progress = F.col("since") > step - shards + 1
        (totals.unionByName(found.withColumn("since", F.lit(step)))
         .groupBy("head", "tail", "slot").agg(F.sum("n").alias("n"), F.min("since").alias("since"))
         .where((F.col("n") >= at_least) | in_progress)
         .write.parquet(f"{folder}/{step}"))
        totals = spark.read.parquet(f"{folder}/{step}")
        if step:
            remove_own_path(spark, f"{folder}/{step - 1}")
            if step >= shards:
                maps[step - shards].destroy()
        marks.append(packed_map(totals.where((F.col("n") >= at_least) & (F.col("slot") >= 0)), F.col("slot")))
        if step >= shards - 1 and marks[-1] == marks[-1 - shards]:
            break
        maps.append(spark.sparkContext.broadcast(marks[-1]))
    remove_own_path(spark, f"{folder}/numbers")
    (counted.select("lang", "size", "phrase", "n").unionByName(_spelled(totals.where(F.col("n") >= at_least).select("head", "tail", "n"), words))
     .write.parquet(f"{folder}/phrases"))
    for name in ("words", str(step)):
        remove_own_path(spark, f"{folder}/{name}")
    return spark.read.parquet(f"{folder}/phrases")


def mine_collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", longest: int = 4, at_least: int = 30,
                      contained_percent: int = 80, top: int = 2000, shards: int = 2) -> DataFrame:
    """The ``top`` phrases per language: ``lang, rank, phrase, a, l, r, n, score``.

    A candidate has 2 to ``longest`` words (at most 4) and occurs ``a`` >= ``at_least`` times within pieces of text, which
    end at punctuation and line breaks. Cutting it in two parts that occur ``l`` and ``r`` times gives the score
    floor(2,000,000 a / (l + r)); its weakest cut counts, of equal ones the first. A candidate goes when a longer one
    holds it and occurs at least ``contained_percent`` / 100 as often. ``n`` is the number of all words of the language.
    Ties are broken by ``a``, then by the phrase's bytes. A NULL language is ``und``; NULL and empty texts have no words.
    Repeated rows count each time; other columns are ignored; an empty table gives no rows.
    """
    counts = frequent_phrases(docs, lang_col, text_col, longest, at_least, shards)
    known = counts.where("size > 0").select("lang", "phrase", "n")
    candidates = counts.where("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"))
    words = F.split("phrase", " ")

    def part(start: Column, length: Column) -> Column:
        return F.array_join(F.slice(words, start, length), " ")

    cut = F.col("cut")
    cuts = (candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .withColumn("left", part(F.lit(1), cut)).withColumn("right", part(cut + 1, F.col("size") - cut))
            .join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
            .join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
            .withColumn("score", F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0)) div (cast(l as decimal(19,0)) + r)")))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    within = (candidates.where("size > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
              .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
              .groupBy("lang", part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer")))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    some = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    ranked = (scored.join(within, ["lang", "phrase"], "left")
              .where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * contained_percent))
              .select("lang", "phrase", "a", "best.l", "best.r", "best.score")
              .withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= top)
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top))
    totals = counts.where("size = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The strongest phrases of two to four words in every language of the corpus."""
    return mine_collocations(spark.read.parquet(f"{source_dir}/documents.parquet"))
