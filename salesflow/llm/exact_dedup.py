"""Exact duplicates by content-defined chunk recipes.

A text is cut where its own characters say so, never at fixed positions.  Its
recipe is the ordered list of its chunks' hashes.  Only texts whose recipe and
length occur twice go on: their chunks are deduplicated into a dictionary whose
64-bit identifiers are verified against SHA-256 digests, and texts are equal
when their ordered lists of verified identifiers are.  Texts are read once and
never moved; what moves is about 40 bytes for each chunk of a candidate.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.llm.rows import keep_rows, text_key
from salesflow.llm.storage import stored

# A chunk ends after the first white space from its 1,024th character on that
# stands before a letter a to h, and at 8,192 characters at the latest.
CHUNK = r"(?s).{1023,8191}?\s(?=[a-h])|.{1,8192}"


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and nothing else.  ``lower`` does the same, and
    faster, where all characters are ASCII."""
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def chunk_recipes(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``, without its text: a row number ``row``, the
    digest and length of the normalised text, and its chunks in order."""
    text = lower_ascii(F.coalesce("text", F.lit("")))
    chunks = F.transform(F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0)),
                         lambda c: F.struct(F.xxhash64(c).alias("hash"), F.unhex(F.sha2(c, 256)).alias("digest")))
    return (docs.select("doc_id", F.sha2(text, 256).alias("text_sha256"), F.octet_length(text).alias("n_bytes"),
                        text_key().alias("text_key"), chunks.alias("chunks"))
            .withColumn("row", F.monotonically_increasing_id())
            .withColumn("recipe", F.xxhash64(F.col("chunks.hash"))))


def verified_lists(candidates: DataFrame) -> DataFrame:
    """``row`` and ``ids``, the ordered verified identifiers of its chunks.

    An identifier is a chunk's hash and a number that is 0 unless chunks with
    different digests share the hash.
    """
    chunks = candidates.select("row", F.posexplode("chunks").alias("pos", "chunk")).select("row", "pos", "chunk.*")
    within = Window.partitionBy("hash").orderBy("digest")
    clashes = (chunks.groupBy("hash", "digest").agg(F.count("*").alias("uses"))
               .withColumn("clash", F.row_number().over(within) - 1)
               .where("clash > 0").drop("uses"))
    ids = chunks.join(clashes, ["hash", "digest"], "left").fillna(0, ["clash"])
    listed = ids.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("pos", "hash", "clash"))).alias("list"))
    return listed.select("row", F.transform("list", lambda x: F.struct(x["hash"], x["clash"])).alias("ids"))


def exact_copies(docs: DataFrame) -> DataFrame:
    """For every row of ``docs``: ``doc_id``, ``keep_id`` (the largest ``doc_id``
    with an equal text), ``group_size``, ``kept``, ``text_sha256`` and
    ``text_key``.

    Texts are equal when identical after lower-casing A to Z; a null text
    equals an empty one.  Exactly one row of a group is kept, also where the
    largest id repeats; null ids lose to all others.
    """
    recipes = stored(chunk_recipes(docs), "recipes")
    repeated = (recipes.groupBy("recipe", "n_bytes").agg(F.count("*").alias("n")).where("n > 1").drop("n"))
    candidates = recipes.join(repeated, ["recipe", "n_bytes"], "left_semi")
    # texts without chunks are all empty and so equal
    lists = (candidates.select("row", "doc_id")
             .join(verified_lists(candidates), "row", "left")
             .withColumn("ids", F.coalesce("ids", F.array().cast("array<struct<hash:bigint,clash:int>>"))))
    members = stored(lists, "recipe-lists")
    order = F.coalesce("doc_id", F.lit(-2**63))
    groups = members.groupBy("ids").agg(
        F.max("doc_id").alias("keep_id"), F.max_by("row", order).alias("keep_row"), F.count("*").alias("group_size"))
    found = members.join(groups, "ids").select("row", "keep_id", "keep_row", "group_size")
    return (recipes.drop("chunks").join(found, "row", "left")
            .select("doc_id",
                    F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                    F.coalesce(F.col("keep_row") == F.col("row"), F.lit(True)).alias("kept"),
                    "text_sha256", "text_key"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts."""
    return keep_rows(docs, stored(exact_copies(docs), "exact-copies"))
