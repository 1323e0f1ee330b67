"""Removal of passages that repeat across documents, found in a suffix array of their lines.

Every document is a sequence of line ids. Distributed prefix doubling sorts all suffixes by
their first 1, 2, 4, ... lines; suffixes with equal ranks lie in one longest-common-prefix
interval of the suffix array and so begin with the same run of lines. A run worth removing
holds at least ``min_words`` words, hence at most that many lines without blank ones, so the
doubling can stop there. The earliest copy of a run stays and later copies go.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators.common import is_small, saved

MIN_WORDS = 50
BROADCAST_LINES = 1_000_000
WORD = r"[^\x20\x09-\x0D]+"  # a run of characters other than the six ASCII blanks

DOC = ["_id", "_version"]  # a document's id, and a hash of its text to tell apart rows that share an id


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumns({
        "_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))),
        "_version": F.xxhash64("text"),
    })


def _lines(docs: DataFrame) -> DataFrame:
    """The documents' non-blank lines: place among them, line number, words, two hashes of the line."""
    numbered = F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("number"), line.alias("line")))
    rows = docs.select(*DOC, F.posexplode(F.filter(numbered, lambda s: s["line"].rlike(WORD))).alias("place", "at"))
    line = F.col("at.line")
    return rows.select(
        *DOC, "place", F.col("at.number").alias("number"),
        F.regexp_count(line, F.lit(WORD)).alias("words"),
        F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b"),
    )


def _ranked(suffixes: DataFrame) -> DataFrame:
    """Replace the sort key (a, b) by ``rank``: 1 + the number of suffixes with a smaller key.

    Suffixes whose key is unique are left out, since no run that begins with it repeats. Only
    one row per distinct key is sorted, whatever the number of suffixes that share it.
    """
    parts = int(suffixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = suffixes.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    keys = saved(keys.repartitionByRange(parts, "a", "b").sortWithinPartitions("a", "b"))
    keys = keys.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("line"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = keys.groupBy("part").agg(F.sum("n").alias("total")).select(
        "part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset")
    )
    upto = Window.partitionBy("part").orderBy("line")
    ranks = keys.withColumn("upto", F.sum("n").over(upto)).join(F.broadcast(offsets), "part")  # a row per partition
    ranks = ranks.select("a", "b", (F.col("offset") + F.col("upto") - F.col("n") + 1).alias("rank"))
    return suffixes.join(ranks, ["a", "b"]).drop("a", "b")


def _runs(lines: DataFrame, min_words: int) -> DataFrame:
    """The shortest runs of at least ``min_words`` words that begin or end at each repeated line.

    Their union over a repeated passage is the whole passage. Runs never cross a line that
    occurs once.
    """
    by_place = Window.partitionBy(*DOC).orderBy("place")
    upto = lines.select(
        *DOC, "place", "words", F.sum("words").over(by_place).alias("upto"),
        (F.col("place") - F.row_number().over(by_place)).alias("chain"),  # the same for lines without a gap
    )
    # A run may end at the first line up to which enough words lie, and start at the last one that
    # leaves enough. Both are neighbours once starts and ends are sorted by words together.
    starts = upto.select(*DOC, "chain", "place", (F.col("upto") - F.col("words") + min_words).alias("at"), F.lit(0).alias("end"))
    marks = starts.union(upto.select(*DOC, "chain", "place", F.col("upto"), F.lit(1)))
    chain = Window.partitionBy(*DOC, "chain")
    is_end = F.col("end") == 1
    marks = marks.select(
        *DOC, "place", "end",
        F.min(F.when(is_end, F.col("place"))).over(chain.orderBy(F.desc("at"), F.desc("end"))).alias("last"),
        F.max(F.when(~is_end, F.col("place"))).over(chain.orderBy("at", "end")).alias("first"),
    )
    first = F.when(is_end, F.col("first")).otherwise(F.col("place"))
    last = F.when(is_end, F.col("place")).otherwise(F.col("last"))
    return marks.select(*DOC, first.alias("place"), (last - first + 1).alias("length")).filter("length is not null").distinct()


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Line numbers (from 0) that belong to a later copy of a repeated run, one row each.

    Returns the document's key columns, ``place`` (counted without blank lines) and ``number``.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    level = saved(_ranked(_lines(docs)).dropDuplicates([*DOC, "place"]))
    first, levels, length = level, [], 1
    while True:
        levels.append(level.select(F.lit(length).alias("power"), *DOC, "place", "rank"))
        if 2 * length > min_words:
            break
        by_place = Window.partitionBy(*DOC).orderBy("place").rangeBetween(length, length)
        pairs = level.select(*DOC, "place", F.col("rank").alias("a"), F.max("rank").over(by_place).alias("b"))
        level = saved(_ranked(pairs.filter("b is not null")))
        length *= 2
        if level.isEmpty():
            break
    ranks = reduce(DataFrame.union, levels)
    power = reduce(
        lambda longer, k: F.when(F.col("length") < 2 * 2**k, 2**k).otherwise(longer),
        range(len(levels) - 1, -1, -1), F.lit(2 ** len(levels)),
    )
    # Two ranks of a power of two, which may overlap, tell the interval of a run of any length.
    runs = _runs(first, min_words).withColumn("power", power)
    tail = ranks.withColumnsRenamed({"place": "tail", "rank": "tail_rank"})
    runs = (
        runs.join(ranks, ["power", *DOC, "place"])
        .withColumn("tail", F.expr("place + length - power"))
        .join(tail, ["power", *DOC, "tail"])
    )
    runs = saved(runs.select(*DOC, "place", "length", "rank", "tail_rank"))
    copy = F.struct(*DOC, "place")
    interval = ["length", "rank", "tail_rank"]
    earliest = runs.groupBy(*interval).agg(F.min(copy).alias("earliest"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    # In a text that repeats itself, lines that overlap the first copy belong to it.
    after = F.struct(*[F.col(f"earliest.{c}") for c in DOC], (F.col("earliest.place") + F.col("length")).alias("place"))
    later = runs.join(earliest, interval).filter(copy >= after)
    later = later.groupBy(*DOC, "place").agg(F.max("length").alias("length"))
    before = Window.partitionBy(*DOC).orderBy("place").rangeBetween(1 - min_words, 0)
    return (
        first.join(later, [*DOC, "place"], "left")
        .withColumn("reach", F.max(F.col("place") + F.col("length")).over(before))
        .filter("reach > place")
        .select(*DOC, "place", "number")
    )


def _without(text: Column, gone: Column) -> Column:
    """The text without its non-blank lines in the ranges (first, last) of ``gone``, which are in order."""

    def cut(lines: Column) -> Column:
        def piece(g: Column, i: Column) -> Column:
            before = F.when(i == 0, 0).otherwise(gone[i - 1]["last"] + 1)
            blank = F.filter(F.slice(lines, g["first"] + 1, g["last"] - g["first"] + 1), lambda line: ~line.rlike(WORD))
            return F.concat(F.slice(lines, before + 1, g["first"] - before), blank)

        end = F.element_at(gone, -1)["last"] + 1
        return F.concat(F.flatten(F.transform(gone, piece)), F.slice(lines, end + 1, F.size(lines) - end))

    return F.array_join(F.transform(F.array(F.split(text, "\n")), cut)[0], "\n")  # splits the text once


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` (doc_id, text, any other columns) with later copies of repeated passages removed.

    A passage is a run of whole lines with at least ``min_words`` words in all. Its first copy,
    by doc_id and place, stays; in a text that repeats itself, only copies that begin after the
    first one ends go. Adds ``_removed``, the number of lines removed, in place of any column of
    that name; a document may become empty. Null and empty texts and texts without a repeated passage stay as they are.
    Rows with the same doc_id and text count as one document and keep the same lines; a null
    doc_id comes first.
    """
    lines = saved(repeated_lines(_keyed(docs.select("doc_id", "text")), min_words))
    together = Window.partitionBy(*DOC).orderBy("place")
    ranges = lines.withColumn("island", F.col("place") - F.row_number().over(together)).groupBy(*DOC, "island").agg(
        F.struct(F.min("number").alias("first"), F.max("number").alias("last")).alias("range"), F.count(F.lit(1)).alias("n")
    )
    gone = ranges.groupBy(*DOC).agg(F.sort_array(F.collect_list("range")).alias("gone"), F.sum("n").alias("n"))
    gone = F.broadcast(gone) if is_small(lines, BROADCAST_LINES) else gone
    # The columns travel as one, so that none can clash with those of the join.
    joined = _keyed(docs.select("doc_id", "text", F.struct("*").alias("own"))).join(gone, DOC, "left")
    left = F.when(F.col("gone").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("gone")))
    return joined.select(
        *[left.alias("text") if c == "text" else F.col(f"own.`{c}`") for c in docs.columns if c != "_removed"],
        F.coalesce(F.col("n"), F.lit(0)).cast("int").alias("_removed"),
    )


def document_line_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document without its later copies of passages of 50 words or more."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return without_repeated_lines(docs).withColumnRenamed("_removed", "removed_lines")
