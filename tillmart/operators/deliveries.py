"""File checks that depend on line order. Large files are processed in blocks of lines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmart.functions import paths
from tillmart.operators.joins import join_lookup
from tillmart.operators.running import with_running_total
from tillmart.workspace import materialize

BLOCK_LINES = 65_536


def find_multiline_records(
    listing: DataFrame, lines: DataFrame, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Find CSV records that span multiple lines or are truncated inside a quoted field.

    Boundary lines (``edge``) have an odd number of quotes and alternately open and close such
    records. A first pass counts them per block, so only blocks overlapping a record are shuffled.
    """
    is_boundary = F.expr(
        """contains(line_text, '"') AND regexp_count(line_text, '"') % 2 = 1"""
    )
    flagged_lines = lines.filter(paths.is_csv()).withColumns(
        {"block": _block_id(block_lines), "edge": is_boundary.cast("int")}
    )
    file_window = Window.partitionBy("file_path").orderBy("block")
    affected_blocks = materialize(
        flagged_lines.groupBy("file_path", "block")
        .agg(F.sum("edge").alias("edges"))
        .withColumn("edges_before", F.sum("edges").over(file_window) - F.col("edges"))
        .filter("edges > 0 OR edges_before % 2 = 1")
        .join(listing, "file_path", "left_semi")
    )
    block_window = Window.partitionBy("file_path", "block").orderBy("line_no")
    ordered_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
        "line_text"
    ]
    return (
        flagged_lines.join(affected_blocks, ["file_path", "block"])
        .withColumn(
            "edges_seen", F.col("edges_before") + F.sum("edge").over(block_window)
        )
        .filter("edge = 1 OR edges_seen % 2 = 1")
        .groupBy("file_path", F.expr("(edges_seen + 1) div 2").alias("record_no"))
        .agg(
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
            F.array_join(ordered_lines, "\n").alias("record_text"),
            (F.sum("edge") == 2).alias("complete"),
        )
        .drop("record_no")
    )


def find_duplicate_files(
    listing: DataFrame, lines: DataFrame, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Find CSV files with the same lines, in the same order, as a file that arrived earlier.

    A cheap order-independent checksum rules out nearly all files without shuffling their lines.
    Only the remaining candidates have their lines numbered and hashed with SHA-256.
    """
    checksum = F.xxhash64(F.count("*"), F.bit_xor(F.xxhash64("line_text")))
    files = materialize(
        lines.filter(paths.is_csv())
        .groupBy("file_path")
        .agg(F.count("*").alias("line_count"), checksum.alias("checksum"))
        .join(listing.select("file_path", "modified_at"), "file_path")
    )
    duplicate_checksums = (
        files.groupBy("checksum").count().filter("count > 1").select("checksum")
    )
    candidates = join_lookup(files, duplicate_checksums, "checksum", "left_semi")
    candidate_lines = join_lookup(
        lines, candidates.select("file_path"), "file_path", "left_semi"
    )
    digests = materialize(
        _compute_file_digests(candidate_lines, block_lines).join(files, "file_path")
    )
    originals = digests.groupBy("digest").agg(
        F.min(F.struct("modified_at", "file_path"))["file_path"].alias("original_path")
    )
    return (
        join_lookup(digests, originals, "digest")
        .filter("file_path != original_path")
        .select(
            "file_path",
            "original_path",
            "line_count",
            (paths.file_name() == paths.file_name("original_path")).alias("same_name"),
        )
    )


def _block_id(block_lines: int) -> Column:
    return F.expr(f"line_no div {block_lines}")


def _compute_file_digests(lines: DataFrame, block_lines: int) -> DataFrame:
    """Compute a 240-bit ``digest`` per file by XORing the hashes of its (position, line) pairs.

    XOR is commutative and associative, so no single task has to process a whole file.
    """
    line_hash = F.sha2(F.concat_ws(":", "place", "line_text"), 256)
    digest_parts = [
        F.bit_xor(F.conv(F.substring("line_hash", start, 15), 16, 10).cast("bigint"))
        for start in (1, 16, 31, 46)
    ]
    numbered_lines = with_running_total(
        lines,
        "place",
        F.lit(1),
        groups=["file_path"],
        order="line_no",
        block=_block_id(block_lines),
    )
    return (
        numbered_lines.select("file_path", line_hash.alias("line_hash"))
        .groupBy("file_path")
        .agg(F.concat_ws("-", *digest_parts).alias("digest"))
    )
