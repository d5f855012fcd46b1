"""Detecting licence statements in documents with ordered signature rules.

A text becomes one line of lower-case words separated by single spaces, so every rule is a pattern over
words. Rules are listed from the most to the least specific, and each looks only at texts that hold its
keyword. A detection is dropped if it lies within one of an earlier rule, so a general statement inside a
specific one ("apache license" inside "apache license version 2 0") never appears beside it, while
statements that merely overlap are both reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text import whole_text

#: Characters that separate words: ASCII other than letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that are always reported, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Families whose versions follow one wording: label, keyword, names, versions.
VERSIONED = (
    ("agpl", "affero", "(?:gnu )?affero general public licen[sc]e", ("1 0", "3 0")),
    ("agpl", "agpl", "agpl", ("1 0", "3 0")),
    ("lgpl", "lesser", "(?:gnu )?lesser general public licen[sc]e", ("2 1", "3 0")),
    ("lgpl", "library", "(?:gnu )?library general public licen[sc]e", ("2 0",)),
    ("lgpl", "lgpl", "(?:gnu )?lgpl", ("2 0", "2 1", "3 0")),
    ("gpl", "general public", "(?:gnu )?general public licen[sc]e", ("1 0", "2 0", "3 0")),
    ("gpl", "gpl", "(?:gnu )?gpl", ("1 0", "2 0", "3 0")),
    ("gfdl", "documentation", "(?:gnu )?free documentation licen[sc]e", ("1 1", "1 2", "1 3")),
    ("apache", "apache", "apache(?: software)?(?: licen[sc]e)?", ("1 0", "1 1", "2 0")),
    ("mpl", "mozilla", "mozilla public licen[sc]e", ("1 0", "1 1", "2 0")),
    ("mpl", "mpl", "mpl", ("1 0", "1 1", "2 0")),
    ("epl", "eclipse", "eclipse public licen[sc]e", ("1 0", "2 0")),
    ("eupl", "european", "european union public licen[sc]e", ("1 0", "1 1", "1 2")),
    ("cddl", "development", "common development and distribution licen[sc]e", ("1 0", "1 1")),
    ("cpl", "common public", "common public licen[sc]e", ("1 0",)),
    ("ofl", "open font", "(?:sil )?open font licen[sc]e", ("1 0", "1 1")),
    ("artistic", "artistic", "artistic licen[sc]e", ("1 0", "2 0")),
    ("afl", "academic free", "academic free licen[sc]e", ("1 1", "2 0", "2 1", "3 0")),
    ("osl", "open software", "open software licen[sc]e", ("1 0", "2 0", "2 1", "3 0")),
    ("apsl", "apple public", "apple public source licen[sc]e", ("1 0", "1 1", "1 2", "2 0")),
    ("lppl", "latex", "latex project public licen[sc]e", ("1 0", "1 1", "1 2", "1 3")),
    ("zpl", "zope", "zope public licen[sc]e", ("1 1", "2 0", "2 1")),
    ("php", "php", "php licen[sc]e", ("3 0", "3 01")),
    ("python", "python", "python(?: software foundation)? licen[sc]e", ("2 0",)),
    ("boost", "boost", "boost software licen[sc]e", ("1 0",)),
    ("cecill", "cecill", "cecill(?: free software)?(?: licen[sc]e)?", ("1 0", "1 1", "2 0", "2 1")),
    ("ecl", "educational", "educational community licen[sc]e", ("1 0", "2 0")),
    ("odbl", "open database", "open database licen[sc]e", ("1 0",)),
    ("odc-by", "open data commons", "open data commons attribution licen[sc]e", ("1 0",)),
)

#: Creative Commons conditions and how they are written, longest first.
CREATIVE_COMMONS = (
    ("cc-by-nc-nd", "by nc nd|attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?"),
    ("cc-by-nc-sa", "by nc sa|attribution non ?commercial share ?alike"),
    ("cc-by-nd", "by nd|attribution no ?deriv(?:ative)?s?(?: works)?"),
    ("cc-by-nc", "by nc|attribution non ?commercial"),
    ("cc-by-sa", "by sa|attribution share ?alike"),
    ("cc-by", "by|attribution"),
)
CC_VERSIONS = ("1 0", "2 0", "2 1", "2 5", "3 0", "4 0")

#: Other statements, most specific first: label, keyword, pattern, confidence.
STATEMENTS = (
    ("cc0-1.0", "cc0", "cc0 1 0(?: universal)?", 1.0),
    ("cc0", "cc0", "cc0", 0.9),
    ("cc0", "cc zero", "cc zero", 0.9),
    ("cc0", "creative commons zero", "creative commons zero", 0.9),
    ("pddl", "public domain dedication", "public domain dedication and licen[sc]e", 0.9),
    ("public-domain", "public domain", "(?:released|dedicated|placed|contributed) (?:in|in ?to|to) the public domain", 1.0),
    ("public-domain", "public domain", "(?:is|are) in the public domain", 0.9),
    ("public-domain", "public domain", "public domain dedication", 0.9),
    ("public-domain", "public domain", "public domain mark", 0.9),
    ("unlicense", "unlicense", "(?:the )?unlicense", 0.9),
    ("unlicense", "unencumbered", "free and unencumbered software released", 1.0),
    ("mit-0", "mit no", "mit no attribution(?: licen[sc]e)?", 1.0),
    ("mit", "permission is hereby granted", "permission is hereby granted free of charge to any person obtaining a copy", 1.0),
    ("mit", "mit", "(?:under|released under|licen[sc]ed under) (?:the )?(?:terms of the )?mit licen[sc]e", 1.0),
    ("mit", "mit", "(?:the )?mit licen[sc]e", 0.9),
    ("mit", "expat", "expat licen[sc]e", 0.9),
    ("x11", "x11", "x11 licen[sc]e", 0.9),
    ("isc", "permission to use", "permission to use copy modify and or distribute this software for any purpose", 1.0),
    ("isc", "isc", "isc licen[sc]e", 0.9),
    ("0bsd", "0bsd", "0bsd", 0.9),
    ("0bsd", "zero clause bsd", "zero clause bsd", 0.9),
    ("bsd-4-clause", "bsd", "(?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: licen[sc]e)?", 1.0),
    ("bsd-3-clause", "bsd", "(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: licen[sc]e)?", 1.0),
    ("bsd-2-clause", "bsd", "(?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: licen[sc]e)?", 1.0),
    ("bsd-3-clause", "new bsd", "new bsd licen[sc]e", 1.0),
    ("bsd-2-clause", "simplified bsd", "simplified bsd licen[sc]e", 1.0),
    ("bsd-2-clause", "freebsd", "freebsd licen[sc]e", 0.9),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification", 1.0),
    ("bsd", "bsd", "bsd(?: style)? licen[sc]e", 0.8),
    ("zlib", "zlib", "zlib(?: libpng)? licen[sc]e", 0.9),
    ("libpng", "libpng", "libpng licen[sc]e", 0.9),
    ("wtfpl", "wtfpl", "wtfpl", 0.9),
    ("beerware", "beer", "beer ?ware licen[sc]e", 0.9),
    ("openssl", "openssl", "openssl licen[sc]e", 0.9),
    ("curl", "curl", "curl licen[sc]e", 0.9),
    ("postgresql", "postgresql", "postgresql licen[sc]e", 0.9),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa(?: open source)? licen[sc]e", 0.9),
    ("vim", "vim", "vim licen[sc]e", 0.9),
    ("w3c", "w3c", "w3c (?:software|document) (?:notice and )?licen[sc]e", 0.9),
    ("unicode", "unicode", "unicode licen[sc]e", 0.9),
    ("ms-pl", "microsoft", "microsoft public licen[sc]e", 0.9),
    ("ms-rl", "microsoft", "microsoft reciprocal licen[sc]e", 0.9),
    ("sspl", "server side", "server side public licen[sc]e", 0.9),
    ("busl", "business source", "business source licen[sc]e", 0.9),
    ("elastic", "elastic", "elastic licen[sc]e", 0.9),
    ("ogl", "open government", "open government licen[sc]e", 0.9),
    ("creative-commons", "creative commons", "creative commons(?: licen[sc]e)?", 0.6),
    ("reserved", "rights reserved", "all rights reserved", 0.5),
    ("some-rights-reserved", "rights reserved", "some rights reserved", 0.5),
    ("proprietary", "proprietary", "proprietary and confidential", 0.7),
    ("proprietary", "without", "may not be (?:reproduced|copied|redistributed) without", 0.7),
    ("copyleft", "copyleft", "copyleft", 0.5),
    ("no-warranty", "warranty", "without warranty of any kind", 0.4),
    ("copyright", "copyright", "copyright (?:c )?(?:19|20)[0-9]{2}", 0.4),
)


DETECTIONS = "array<struct<label:string,start:int,end:int,confidence:double>>"


def signature_rules() -> list[tuple[str, str, str, float]]:
    """All rules in the order they run: label, keyword, pattern over words, confidence."""
    link = "(?: licen[sc]e)?(?: version| v)? ?"
    rules = []
    for label, wording in CREATIVE_COMMONS:
        for version in CC_VERSIONS:
            number = version.replace(" ", ".")
            rules.append((f"{label}-{number}", "cc by" if label == "cc-by" else "cc ", f"cc {wording.split('|')[0]}{link}{version}", 1.0))
            rules.append((f"{label}-{number}", "creative commons", f"creative commons (?:{wording}){link}{version}(?: international| unported)?", 1.0))
        rules.append((label, "cc ", f"cc {wording.split('|')[0]}", 0.9))
        rules.append((label, "creative commons", f"creative commons (?:{wording})", 0.9))
    for label, keyword, names, versions in VERSIONED:
        # "2" also stands for "2 0", so it has to come after "2 1"
        for version in sorted(versions, key=lambda v: v.endswith(" 0")):
            short = version.removesuffix(" 0")
            number = f"{short} 0|{short}" if version.endswith(" 0") else version
            rules.append((f"{label}-{version.replace(' ', '.')}", keyword, f"(?:{names}){link}(?:{number})(?: or later| only)?", 1.0))
    for label, keyword, names, _ in VERSIONED:
        if label != "apache":
            rules.append((label, keyword, f"(?:{names})", 0.8))
    rules.append(("apache", "apache", "apache(?: software)? licen[sc]e", 0.8))
    return rules + list(STATEMENTS)


def word_line(text: Column) -> Column:
    """The text's words in lower case, each with one space before it, and one space at the end."""
    return F.concat(F.lit(" "), F.ltrim(F.regexp_replace(F.concat(F.lower(text), F.lit(" ")), SEPARATORS, " ")))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _places(line: Column, rules: Column) -> Column:
    """Where each rule matches, in word numbers, by start and then longest first."""
    def of_rule(rule: Column) -> Column:
        # "#" and "~" cannot occur in words, so they mark a match's first and last word
        words = F.split(F.regexp_replace(line, rule["pattern"], F.lit(" #$1~")), " ")
        numbers = F.transform(words, lambda word, at: F.struct(word.alias("word"), at.alias("at")))
        starts = F.transform(F.filter(numbers, lambda n: F.startswith(n["word"], F.lit("#"))), lambda n: n["at"] - 1)
        ends = F.transform(F.filter(numbers, lambda n: F.endswith(n["word"], F.lit("~"))), lambda n: n["at"])
        return F.zip_with(starts, ends, lambda start, end: F.struct(
            start.alias("start"), (-end).alias("back"), rule["rule"].alias("rule"), rule["label"].alias("label"),
            rule["confidence"].alias("confidence")))
    return F.array_sort(F.flatten(F.transform(rules, of_rule)))


def _uncontained(places: Column) -> Column:
    """The first place of every label that is not within a match of an earlier rule.

    One pass in order of ``places`` keeps only the matches that reach beyond the current start, so its
    state is bounded by the rules, however many matches a text has.
    """
    nothing = F.struct(F.array().cast("array<struct<back:int,rule:int>>").alias("open"), F.array().cast(DETECTIONS).alias("found"))

    def step(state: Column, place: Column) -> Column:
        still = F.filter(state["open"], lambda o: -o["back"] > place["start"])
        hidden = F.exists(still, lambda o: (o["back"] <= place["back"]) & (o["rule"] < place["rule"]))
        known = F.exists(state["found"], lambda f: f["label"] == place["label"])
        return F.struct(
            F.array_append(still, F.struct(place["back"].alias("back"), place["rule"].alias("rule"))).alias("open"),
            F.when(hidden | known, state["found"]).otherwise(F.array_append(state["found"], F.struct(
                place["label"].alias("label"), place["start"].alias("start"), (-place["back"]).alias("end"),
                place["confidence"].alias("confidence")))).alias("found"))
    return F.aggregate(places, nothing, step, lambda state: state["found"])


def detect_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``<id_col>, n_words, n_base, first_word, last_word, base_labels, labels, score, detections``.

    ``n_base`` counts the places of the fixed phrases, ``first_word`` and ``last_word`` are the smallest and
    largest word index where one starts (NULL without any). ``labels`` adds what the signature rules
    find; both label lists are distinct, sorted and comma-joined, and empty without a detection.
    ``detections`` has the first place of each such label, from word ``start`` up to but not including ``end``.
    ``score`` is the confidence of the surest detection, 0 without any. NULL and empty texts have no
    words and no labels. Repeated rows are judged alike; other columns are ignored.
    """
    line = F.col("__line")
    frame = docs.select(id_col, word_line(whole_text(text_col)).alias("__line"))
    frame = frame.withColumn("n_words", (_spaces(line) - 1).cast("long"))
    counts, firsts, lasts = [], [], []
    for phrase in PHRASES:
        found = F.contains(line, F.lit(f" {phrase} "))
        counts.append(F.when(found, F.regexp_count(line, F.lit(f" {phrase}(?= )"))).otherwise(0))
        before = F.substring(line, F.lit(1), F.locate(f" {phrase} ", line) - 1)
        after = F.substring_index(line, f" {phrase} ", -1)
        firsts.append(F.when(found, _spaces(before)))
        lasts.append(F.when(found, F.col("n_words") - _spaces(after) - len(phrase.split())))
    base = F.filter(F.array(*[F.when(c > 0, F.lit(label)) for c, label in zip(counts, PHRASES.values())]),
                    lambda label: label.isNotNull())

    # every keyword is looked up once; a text without any runs no rule
    signatures = signature_rules()
    keywords = F.array(*[F.lit(f" {keyword}") for keyword in sorted({rule[1] for rule in signatures})])
    present = F.filter(keywords, lambda keyword: F.contains(line, keyword))
    rules = F.array(*[F.struct(F.lit(number).alias("rule"), F.lit(label).alias("label"), F.lit(f" {keyword}").alias("keyword"),
                               F.lit(f" ({pattern})(?= )").alias("pattern"), F.lit(confidence).alias("confidence"))
                      for number, (label, keyword, pattern, confidence) in enumerate(signatures)])
    detected = F.transform(F.array(present), lambda found: F.filter(
        rules, lambda rule: F.array_contains(found, rule["keyword"]) & F.regexp_like(line, rule["pattern"])))[0]
    frame = (frame.withColumn("__base", base)
             .withColumn("n_base", sum(counts, F.lit(0)).cast("long"))
             .withColumn("first_word", F.least(*firsts).cast("long"))
             .withColumn("last_word", F.greatest(*lasts).cast("long"))
             .withColumn("__rules", detected)
             .withColumn("detections", F.when(F.size("__rules") > 0, _uncontained(_places(line, F.col("__rules"))))
                         .otherwise(F.array().cast(DETECTIONS))))
    labels = F.array_union("__base", "detections.label")
    return frame.select(
        id_col, "n_words", "n_base", "first_word", "last_word",
        F.array_join(F.array_sort("__base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.greatest(F.array_max("detections.confidence"), F.when(F.size("__base") > 0, 0.5).otherwise(0.0)).alias("score"),
        "detections")


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence statements of every document."""
    return detect_licenses(spark.read.parquet(f"{source_dir}/documents.parquet"))
