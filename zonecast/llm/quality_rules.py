"""Rule-based text quality with cross-document line frequency, in Spark SQL functions only.

Two rules look at one document: too few words, and too many words inside
repeated three-word windows. The third looks across documents: lines that many
different documents of one host carry are boilerplate; they are removed, and a
document that has little else is rejected.

The texts are read once. That pass leaves the counts of each document and a
hash of each of its lines, a small table that the line counts and the
verdict are then computed from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm.tables import WHITE_SPACE, table, written
from zonecast.session import run_id

SYMBOLS = "[#*$%&|<>]"
BLANKS = " \t\n\x0b\x0c\r"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _words(text: Column) -> Column:
    bare = F.btrim(text, F.lit(BLANKS))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, f"[{WHITE_SPACE}]+"))


def document_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """One row per document: ``doc_id``, ``host``, the counts and ``lines``.

    ``n_repeat_words`` counts the words that lie in a three-word window found
    twice or more in the text. Windows are compared by hash: each window's
    position replaces the lowest bits of its 64-bit hash, so that one sort of
    plain numbers puts equal windows side by side and still tells where they are.
    ``lines`` holds hash and length of each distinct line.
    """
    base = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"),
        F.coalesce(F.col(text_col), F.lit("")).alias("body"),
    )
    split = base.select(
        "doc_id", "host", "body", _words(F.col("body")).alias("words"),
        F.filter(F.split("body", "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "").alias("kept_lines"),
    )
    hashed = split.select(
        "doc_id",
        "host",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("kept_lines") - F.size(F.array_distinct("kept_lines"))).cast("long").alias("n_dup_lines"),
        F.array_distinct(
            F.transform(
                "kept_lines",
                lambda line: F.struct(
                    F.xxhash64(F.lower(F.btrim(line, F.lit(BLANKS)))).alias("line"),
                    F.char_length(F.btrim(line, F.lit(BLANKS))).alias("chars"),
                ),
            )
        ).alias("lines"),
        F.expr(
            "if(size(words) < 3, array(), transform(sequence(0, greatest(size(words) - 3, 0)),"
            " i -> xxhash64(get(words, i), get(words, i + 1), get(words, i + 2))))"
        ).cast("array<bigint>").alias("windows"),
        F.length(F.bin(F.size("words").cast("long"))).alias("bits"),
    )
    placed = hashed.withColumn(
        "placed",
        F.expr(
            "if(size(array_distinct(windows)) = size(windows), array(),"
            " sort_array(transform(windows, (h, i) -> shiftleft(shiftright(h, bits), bits) | i)))"
        ).cast("array<bigint>"),
    )
    repeated = placed.withColumn(
        "at",
        F.expr(
            "transform(filter(placed, (x, i) ->"
            " shiftright(x, bits) <=> shiftright(get(placed, i - 1), bits)"
            " or shiftright(x, bits) <=> shiftright(get(placed, i + 1), bits)),"
            " x -> x & (shiftleft(1L, bits) - 1))"
        ),
    )
    return repeated.select(
        "doc_id",
        "host",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        F.expr("size(array_distinct(concat(at, transform(at, x -> x + 1), transform(at, x -> x + 2))))")
        .cast("long").alias("n_repeat_words"),
        "lines",
    )


def quality_verdicts(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    line_min_documents: int = 50,
    min_left_share: float = 0.3,
) -> DataFrame:
    """Judge every document: counts, ``base_failed``, ``left_share`` and ``kept``.

    A line is removed where more than ``line_min_documents`` different documents
    of its host carry it, however large the host is. Copies, which have the same set
    of lines, count as one document, so that a widely copied document isn't taken for
    boilerplate. ``left_share`` is the share of the document's line characters that
    stay; below ``min_left_share`` the document is depleted and rejected.

    Null and empty texts have no words and fail the base rules; a null host is a
    host of its own; rows with equal ids are judged together for line removal;
    an empty table gives an empty result. Other columns are never looked at.
    """
    counts = written(document_counts(docs, id_col, text_col, host_col), "quality-counts")
    copy = F.xxhash64(F.array_sort(F.transform("lines", lambda x: x["line"])))
    lines = counts.select("doc_id", "host", copy.alias("copy"), F.inline("lines"))
    # Counting distinct documents in two steps keeps a line that a whole host shares out of any single task.
    frequency = lines.groupBy("host", "line", "copy").agg(F.lit(1).alias("one")).groupBy("host", "line").count()
    frequent = frequency.filter(F.col("count") > line_min_documents).select("host", "line")
    removed = lines.join(frequent, ["host", "line"]).groupBy("doc_id").agg(F.sum("chars").alias("removed"))
    total = F.aggregate("lines", F.lit(0).cast("long"), lambda acc, x: acc + x["chars"])
    judged = counts.join(removed, "doc_id", "left").select(
        "doc_id",
        *COUNTS,
        ((F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))).alias("base_failed"),
        F.when(total > 0, 1 - F.least(F.coalesce("removed", F.lit(0)), total) / total).otherwise(0.0).alias("left_share"),
    )
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("left_share") >= min_left_share))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document of ``documents``."""
    return quality_verdicts(table(spark, data_dir, "documents"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The rows that pass the quality rules, with all their columns.

    Rows are told apart by a key of their own, so that a text is judged by itself, whether
    its id is missing or another text has it too. An empty table stays empty.
    """
    key = f"row_{run_id()}"
    keyed = written(docs.withColumn(key, F.monotonically_increasing_id()), "keyed-documents")
    good = quality_verdicts(keyed, id_col=key).filter("kept").select(F.col("doc_id").alias(key))
    return keyed.join(good, key, "left_semi").select(*docs.columns)
