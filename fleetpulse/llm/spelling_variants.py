"""Group the spelling variants of a corpus' words.

Letters are hashed to a few symbols, so all strings one edit away from a
reduced word can be generated. They are joined with the reduced vocabulary, and
the words behind each match are compared letter by letter. Of two neighbouring
reduced words one generates the other: the longer one by deletions, which are
the insertions of the shorter one, or else the one whose symbol comes first.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import common

LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
RUN, NO_LETTER = re.compile(r"[a-zÀ-ÿ]+"), re.compile(r"[^a-zÀ-ÿ]")
#: Of UTF-8 bytes; no byte of another letter is A-Z.
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
SYMBOLS = "abcdefgh"
#: Words up to this length are compared by their neighbourhoods, whose size grows with the square of the length.
LONGEST = 40
#: Code points read at once, and distinct words counted before they are passed on.
PIECE, HELD = 1 << 20, 200_000


def word_counts(docs: DataFrame, misspell: int = 0, least_length: int = 5) -> DataFrame:
    """``word, n``: occurrences of each word of ``docs`` (``doc_id, text``) with ``least_length`` code points or more.

    Words are runs of Latin letters, with A-Z in lower case. With ``misspell``,
    about one in so many (document, word) pairs loses a letter, chosen by the
    CRC-32 of ``<doc_id>:<word>``; this plants misspellings at a known rate.
    Null texts have no words and a null id counts as empty text.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, int] = {}

        def passed_on() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays(
                [pa.array(totals.keys(), pa.string()), pa.array(totals.values(), pa.int64())], ["word", "n"]
            )
            totals.clear()
            return batch

        for batch in batches:
            for doc_id, raw in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text, start = raw.as_py().translate(LOWER).decode(), 0
                prefix = zlib.crc32(f"{doc_id}:".encode())
                while start < len(text):
                    gap = NO_LETTER.search(text, start + PIECE)
                    end = gap.start() if gap else len(text)
                    for word, n in Counter(RUN.findall(text, start, end)).items():
                        if misspell:
                            drawn = zlib.crc32(word.encode(), prefix)
                            if drawn % misspell == 0:
                                place = drawn % len(word)
                                word = word[:place] + word[place + 1 :]
                        if len(word) >= least_length:
                            totals[word] = totals.get(word, 0) + n
                    start = end
                if len(totals) >= HELD:
                    yield passed_on()
        if totals:
            yield passed_on()

    texts = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), common.text_or_empty().cast("binary"))
    return texts.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def reduced(word: Column) -> Column:
    """``word`` with each letter hashed to one of ``SYMBOLS``."""
    return F.translate(word, LETTERS, "".join(SYMBOLS[zlib.crc32(c.encode()) % len(SYMBOLS)] for c in LETTERS))


def _neighbourhood(word: Column) -> Column:
    """Hashes of a reduced word (first) and of the neighbours that it generates: deletions and later symbols."""
    places = F.sequence(F.lit(1), F.length(word))

    def with_later_symbols(place: Column) -> Column:
        later = F.filter(F.array(*map(F.lit, SYMBOLS)), lambda s: s > F.substring(word, place, F.lit(1)))
        return F.transform(later, lambda s: F.xxhash64(F.overlay(word, s, place, F.lit(1))))

    return F.array_distinct(F.concat(
        F.array(F.xxhash64(word)),
        F.transform(places, lambda i: F.xxhash64(F.overlay(word, F.lit(""), i, F.lit(1)))),
        F.flatten(F.transform(places, with_later_symbols)),
    ))


def _halves(word: Column) -> Column:
    """Hashes of both halves of a long word: one edit leaves the first or the last half of the shorter word as it is."""
    size = F.length(word)

    def keys(shorter: Column) -> Column:
        half = F.floor(shorter / 2).cast("int")
        return F.array(
            F.xxhash64(shorter, F.lit("first"), F.substring(word, F.lit(1), half)),
            F.xxhash64(shorter, F.lit("last"), F.substring(word, size - half + 1, half)),
        )

    return F.concat(keys(size), keys(size - 1))


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: all ordered pairs of distinct ``words`` (``word, n``) that one edit separates."""
    apart = F.levenshtein("word", "near", 1) == 1
    other = [F.col("word").alias("near"), F.col("n").alias("near_n")]
    short = words.where(F.length("word") <= LONGEST + 1).withColumn("reduced", reduced(F.col("word")))
    keyed = short.select("word", "n", F.posexplode(_neighbourhood(F.col("reduced"))).alias("place", "key"))
    # Words that are reduced to the same string meet twice, at the first place of each.
    once = (F.col("place") > 0) | (F.col("word") < F.col("near"))
    pairs = keyed.join(short.select(F.xxhash64("reduced").alias("key"), *other), "key").where(once & apart)
    long = words.where(F.length("word") > LONGEST).withColumn("key", F.explode(_halves(F.col("word"))))
    beyond = (F.col("word") < F.col("near")) & (F.greatest(F.length("word"), F.length("near")) > LONGEST + 1)
    long_pairs = long.join(long.select("key", *other), "key").where(beyond & apart)
    columns = ["word", "n", "near", "near_n"]
    found = pairs.select(*columns).unionByName(long_pairs.select(*columns).distinct())
    back = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), *(F.col(c).alias(o) for c, o in (("word", "near"), ("n", "near_n"))))
    return found.select(F.inline(F.array(F.struct(*columns), back)))


def spelling_variants(words: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each of ``words`` (``word, n``; distinct, not null).

    ``n_near`` counts the words one inserted, deleted or replaced code point
    away. The most frequent of them (ties: the first in code-point order) is
    the word's ``form`` if it is at least twice as frequent. ``root`` follows
    the forms to the last one; a word without a form is its own root. An empty
    table gives no rows.
    """
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    joined = words.join(near, "word", "left")
    has_form = -F.col("best.less") >= 2 * F.col("n")
    forms = common.stored(joined.select(
        "word", F.when(has_form, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(has_form, -F.col("best.less")).alias("form_n"),
    ), "word_forms")
    # A form is twice as frequent as its word, so chains are short; each round doubles the part of them that is followed.
    links = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = common.stored(common.join_groups(links, onward, ["root"], "left"), "word_roots")
        links = followed.select("word", F.coalesce("next", "root").alias("root"))
        if followed.where("next IS NOT NULL").isEmpty():
            break
    return forms.join(links, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def document_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among words with 3 or more occurrences in all documents, with misspellings planted in 1 of 97."""
    words = word_counts(common.table(spark, tables_dir, "documents"), misspell=97).where("n >= 3")
    return spelling_variants(common.stored(words, "word_counts"))
