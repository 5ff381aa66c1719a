"""Deliveries that largely repeat an earlier one, with some lines changed.

Two files overlap by the share of their distinct lines that both have. All pairs at or above
the least overlap are found without comparing all pairs: if two files overlap that much, they
also share one of each file's rarest lines, so only files that do are compared. Lines of a
single file can't be shared; a file with enough of them, as nearly all have, drops out before
any pair is formed. Files with equal content are compared once, by the one that arrived first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.fields import strip_final_cr
from ledgerline.saved import saved
from ledgerline.sources.feed import data_lines

#: A line stands for itself by 128 bits of hashes.
LINE = ["hash", "second_hash"]
CONTENT = ["lines", "content", "second_content"]


def _similar_contents(firsts: DataFrame, lines: DataFrame, least_overlap: float) -> DataFrame:
    """Pairs of files of different content (a, b, each pair once) that overlap enough, and how many lines both have."""
    own = lines.join(firsts.select("file", F.col("lines").alias("n")), "file")
    shared = saved(own.join(own.groupBy(*LINE).agg(F.count("*").alias("files")).where("files > 1"), LINE), "shared-lines")
    # of n lines, so many of the rarest can't all be missing in a file that overlaps enough
    telling = F.col("n") - F.ceil(F.col("n") * least_overlap - 1e-9) + 1
    counts = shared.groupBy("file").agg(F.count("*").alias("shared"), F.max(telling).alias("telling"), F.max("n").alias("n"))
    left = counts.select("file", (F.col("telling") - (F.col("n") - F.col("shared"))).alias("left")).where("left > 0")
    rarest = Window.partitionBy("file").orderBy("files", *LINE)
    rare = shared.join(left, "file").withColumn("place", F.row_number().over(rarest)).where("place <= left").select("file", "n", *LINE)
    rare = saved(rare, "rarest-lines")
    others = rare.select(F.col("file").alias("other"), F.col("n").alias("other_n"), *LINE)
    near_size = F.least("n", "other_n") >= F.greatest("n", "other_n") * least_overlap - 1e-9
    pairs = saved(rare.join(others, LINE).where((F.col("file") < F.col("other")) & near_size).select("file", "other").distinct(), "file-pairs")
    return (
        pairs.join(shared.select("file", *LINE), "file")
        .join(shared.select(F.col("file").alias("other"), *LINE), ["other", *LINE])
        .groupBy(F.col("file").alias("a"), F.col("other").alias("b"))
        .agg(F.count("*").alias("both"))
    )


def corrected_deliveries(feed_files: DataFrame, feed_lines: DataFrame, least_overlap: float = 0.8) -> DataFrame:
    """Files that overlap by `least_overlap` or more with a file that arrived strictly earlier, unchanged copies included.

    Headers, empty lines, final carriage returns, repeated lines and the order of lines don't
    matter. original_file is the earlier file with the greatest overlap, of equal ones the
    first to arrive, then the one with the smaller name. added_lines are only in the file,
    removed_lines only in its original.
    """
    files = saved(feed_files.select("file_name", "arrived_at").withColumn("file", F.monotonically_increasing_id()), "numbered-files")
    text = strip_final_cr(F.col("line"))
    hashes = [F.xxhash64(text).alias(LINE[0]), F.xxhash64(F.lit("second"), text).alias(LINE[1])]
    lines = saved(data_lines(feed_lines).join(files.select("file_name", "file"), "file_name").select("file", *hashes).distinct(), "line-hashes")
    contents = lines.groupBy("file").agg(
        F.count("*").alias(CONTENT[0]), F.bit_xor(LINE[0]).alias(CONTENT[1]), F.bit_xor(LINE[1]).alias(CONTENT[2])
    )
    known = saved(files.join(contents, "file"), "file-contents")
    first = F.min(F.struct("arrived_at", "file_name", "file")).alias("first")
    firsts = saved(known.groupBy(*CONTENT).agg(first).select(F.col("first.file").alias("file"), "first", *CONTENT), "first-files")
    found = _similar_contents(firsts, lines, least_overlap)
    itself = firsts.select(F.col("file").alias("a"), F.col("file").alias("b"), F.col("lines").alias("both"))
    both_ways = found.unionByName(found.select(F.col("b").alias("a"), F.col("a").alias("b"), "both")).unionByName(itself)
    originals = firsts.select(F.col("file").alias("b"), F.col("first").alias("original"), F.col("lines").alias("original_lines"))
    candidates = both_ways.join(originals, "b").join(firsts.select(F.col("file").alias("a"), *CONTENT), "a")
    overlap = F.col("both") / (F.col("lines") + F.col("original_lines") - F.col("both"))
    candidates = candidates.withColumn("overlap", overlap).where(F.col("overlap") >= least_overlap)
    best = F.min(F.struct((-F.col("overlap")).alias("less"), "original.arrived_at", "original.file_name", "lines", "original_lines", "both"))
    return (
        known.join(candidates, CONTENT)
        .where(F.col("original.arrived_at") < F.col("arrived_at"))
        .groupBy("file")
        .agg(F.first(known["file_name"]).alias("name"), best.alias("best"))
        .select(
            F.col("name").alias("file_name"),
            F.col("best.file_name").alias("original_file"),
            (-F.col("best.less")).alias("overlap"),
            (F.col("best.lines") - F.col("best.both")).alias("added_lines"),
            (F.col("best.original_lines") - F.col("best.both")).alias("removed_lines"),
        )
    )
