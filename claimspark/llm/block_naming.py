"""Exact deduplication by naming text blocks with integers.

Texts are cut into blocks of a fixed size.  Equal blocks get one integer name,
by sorting them; then the names of adjacent blocks are paired and each distinct
pair gets a new name, until every document has a single one.  Names are given
to whole contents, never to hashes of them, so two documents share a name if
and only if their texts are equal.

The texts are shuffled once.  Blocks that make up a large share of all blocks
would all meet in one task; there can only be a few of those, so they are named
first and handed to every task instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimspark.llm.text import NO_ID, UPPER, original_id
from claimspark.session import store, tune


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def _common_blocks(blocks: DataFrame, at_most: int, at_least_rows: int) -> DataFrame:
    """``(block, common_name)`` of the blocks that hold more than one in ``at_most`` of the rows.

    There are fewer than ``at_most`` such blocks, whatever the input.
    """
    counts = store(blocks.groupBy(F.xxhash64("block").alias("hash")).agg(F.count(F.lit(1)).alias("n")), "block-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    common = counts.filter(F.col("n") > max(at_least_rows, total // at_most)).select("hash")
    texts = blocks.withColumn("hash", F.xxhash64("block")).join(F.broadcast(common), "hash", "left_semi").select("block").distinct()
    return store(texts.select("block", (-1 - F.monotonically_increasing_id()).alias("common_name")), "common-blocks")


def _name_blocks(blocks: DataFrame, common: DataFrame) -> DataFrame:
    """Replace ``block`` by an integer ``name``.

    Equal blocks meet in one task, where sorting brings them together; they
    take the number of the first row among them.
    """
    equal = Window.partitionBy("block").orderBy("row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return store(
        blocks.join(F.broadcast(common), "block", "left")
        # A block that has its name already needs no company: its row goes anywhere.
        .withColumn("block", F.when(F.col("common_name").isNull(), F.col("block")).otherwise(F.xxhash64("id", "part").cast("string").cast("binary")))
        .repartition("block")
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("name", F.coalesce("common_name", F.first("row").over(equal)))
        .drop("block", "common_name", "row"),
        "named-blocks",
    )


def _name_pairs(parts: DataFrame) -> DataFrame:
    """Name the pairs of adjacent parts of each document."""
    pairs = parts.groupBy("id", "twin", F.shiftright("part", 1).alias("part")).agg(
        F.max(F.when(F.col("part") % 2 == 0, F.col("name"))).alias("left"),
        F.coalesce(F.max(F.when(F.col("part") % 2 == 1, F.col("name"))), F.lit(NO_ID)).alias("right"),
    )
    names = store(pairs.select("left", "right").distinct().withColumn("name", F.monotonically_increasing_id()), "pair-names")
    return store(pairs.join(names, ["left", "right"]).select("id", "twin", "part", "name"), "named-pairs")


def exact_duplicates(docs: DataFrame, block_bytes: int = 8192, at_most_common: int = 4096, common_rows: int = 1000) -> DataFrame:
    """Group the documents of ``docs (doc_id, text)`` whose texts are equal but for the case of A-Z.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the largest
    doc_id of the group), ``group_size``, ``kept`` and ``text_sha256`` of the
    lower-cased text.  A null text counts as empty; a null id is the smallest.
    Of rows that repeat both id and text, one is kept.  Other columns are
    ignored; an empty table gives an empty result.

    Blocks found in more than ``common_rows`` rows and in more than one of
    ``at_most_common`` of all rows are handed to every task: at most
    ``at_most_common * block_bytes`` bytes.
    """
    tune(docs.sparkSession)
    text = ascii_lower(F.coalesce(F.col("text"), F.lit("")))
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), text.alias("text")).select(
        "id", F.hash("text").alias("twin"), F.col("text").cast("binary").alias("text")
    )
    n_parts = F.greatest(F.ceil(F.octet_length("text") / block_bytes), F.lit(1)).cast("int")
    blocks = rows.select(
        "id", "twin", "text", n_parts.alias("n_parts"), F.explode(F.sequence(F.lit(0), n_parts - 1)).alias("part")
    ).select(
        "id", "twin", "n_parts", "part",
        F.when(F.col("part") == 0, F.unhex(F.sha2("text", 256))).alias("digest"),
        F.substring("text", F.col("part") * block_bytes + 1, F.lit(block_bytes)).alias("block"),
    )
    named = _name_blocks(blocks, _common_blocks(blocks.select("block"), at_most_common, common_rows))

    levels = [named.filter("n_parts = 1").select("id", "twin", "name").distinct().withColumn("level", F.lit(0))]
    parts = named.filter("n_parts > 1").select("id", "twin", "part", "name").distinct()
    longest = named.agg(F.max("n_parts")).first()[0] or 1
    for level in range(1, (longest - 1).bit_length() + 1):
        # Texts of fewer parts are paired with nothing until the longest is done.
        parts = _name_pairs(parts)
    levels.append(parts.select("id", "twin", "name").withColumn("level", F.lit(1)))

    listed = named.filter("part = 0").groupBy("id", "twin").agg(F.count(F.lit(1)).alias("copies"), F.first("digest").alias("digest"))
    identities = store(listed.join(levels[0].union(levels[1]), ["id", "twin"]), "document-names")
    groups = store(
        identities.groupBy("level", "name").agg(F.sum("copies").alias("group_size"), F.max("id").alias("keep")), "text-groups"
    )
    return (
        identities.join(groups, ["level", "name"])
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        .select(
            original_id().alias("doc_id"), original_id("keep").alias("keep_id"), "group_size",
            ((F.col("id") == F.col("keep")) & (F.col("copy") == 1)).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )
