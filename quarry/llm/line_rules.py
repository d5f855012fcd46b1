"""Rule-based quality filtering that cleans a document line by line before judging it.

Every line is tested on its own: symbol clutter, navigation bars, shouting, boilerplate phrases and
short fragments without closing punctuation. Failing lines are removed, and a document that loses too
much of its text is rejected. Everything is a built-in expression over the row, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text import BLANKS, whole_text, without_blanks, words_of

SYMBOLS = "#*$%&|<>"
CLOSING = r"""[.!?:;…。！？][\x22'”’»)\]]*$"""
#: Phrases of page furniture; a short line that holds one is not prose.
BOILERPLATE = (
    "accept all cookies", "all comments", "click here", "cookie policy", "enable javascript", "follow us on",
    "lorem ipsum", "log in to", "privacy policy", "read more", "share this", "sign up for", "skip to content",
    "subscribe to", "terms of service", "terms of use", "use of cookies",
)
WINDOW = 8


def repeated_words(docs: DataFrame, words: str, out: str) -> DataFrame:
    """Adds ``out``: how many words lie in an eight-word window that the same text holds twice or more.

    Word hashes are folded pairwise three times into window hashes. Only texts with a repeated window
    pay for sorting them; the windows' starts then give the words covered, overlaps counted once.
    """
    def folded(hashes: str, by: int) -> Column:
        return F.zip_with(hashes, F.slice(hashes, by + 1, F.size(hashes)), lambda a, b: F.xxhash64(a, b))

    kept = docs.columns
    frame = docs.withColumn("__windows", F.transform(words, lambda w: F.xxhash64(w)))
    for by in (1, 2, 4):
        frame = frame.withColumn("__windows", folded("__windows", by))
    frame = frame.withColumn("__windows", F.slice("__windows", 1, F.greatest(F.size("__windows") - (WINDOW - 1), F.lit(0))))
    located = F.array_sort(F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    frame = frame.withColumn("__located", F.when(F.size(F.array_distinct("__windows")) < F.size("__windows"), located))
    twice = F.filter("__located", lambda w, i: (w["h"] == F.get("__located", i - 1)["h"])
                     | (w["h"] == F.get("__located", i + 1)["h"]))
    frame = frame.withColumn("__starts", F.array_sort(F.transform(twice, lambda w: w["at"])))
    covered = F.aggregate(
        F.transform("__starts", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get("__starts", i + 1) - at, F.lit(WINDOW)))),
        F.lit(0), lambda total, n: total + n)
    return frame.select(*kept, F.coalesce(covered, F.lit(0)).cast("long").alias(out))


def good_line(line: Column, max_symbol_share: float = 0.05) -> Column:
    """Whether one line reads as prose.

    A line fails when symbols (table and navigation bars among them) make up more than
    ``max_symbol_share`` of its characters, when it is written in capitals throughout, when it has under
    20 characters and no closing punctuation, or when it has under 150 and a boilerplate phrase.
    """
    chars = F.length(line)
    symbols = chars - F.length(F.translate(line, SYMBOLS, ""))
    shouted = (chars >= 20) & (line == F.upper(line)) & (line != F.lower(line))
    fragment = (chars < 20) & ~line.rlike(CLOSING)
    furniture = (chars < 150) & F.lower(line).rlike("|".join(BOILERPLATE))
    return ~((symbols > chars * max_symbol_share) | shouted | fragment | furniture)


def clean_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_loss: float = 0.3,
                    min_words: int = 20) -> DataFrame:
    """One row per document: its counts, its cleaned text, and whether it is kept.

    Returns ``<id_col>, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept,
    lost_chars, clean_text``. A document fails the base rules with under ``min_words`` words or when over
    30% of its words lie in repeated eight-word windows. It is kept when it passes those and the
    removed lines hold at most ``max_loss`` of its word characters. NULL, empty and blank texts have no
    words and are rejected. Repeated rows are judged alike; other columns are ignored.
    """
    text = F.col("__text")
    frame = (docs.select(id_col, whole_text(text_col).alias("__text"))
             .withColumn("__words", words_of(text))
             .withColumn("__lines", F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != ""))
             .withColumn("__good", F.filter("__lines", lambda line: good_line(line))))
    frame = repeated_words(frame, "__words", "n_repeat_words")
    frame = frame.select(
        id_col, "__text", "n_repeat_words",
        F.size("__words").cast("long").alias("n_words"),
        F.length(without_blanks(text)).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        F.array_join("__good", "\n").alias("clean_text"))
    lost = F.col("word_chars") - F.length(without_blanks(F.col("clean_text")))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30)
    return (frame.withColumn("lost_chars", lost.cast("long")).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("lost_chars") <= F.col("word_chars") * max_loss))
            .select(id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    "kept", "lost_chars", "clean_text"))


def document_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line-first quality verdict and counts for every document."""
    return clean_documents(spark.read.parquet(f"{source_dir}/documents.parquet")).drop("clean_text")
