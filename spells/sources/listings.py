"""Responses of the file-listing service: status, manifest and the next files to fetch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILES_SCHEMA = "isTruncated boolean, files array<struct<filename: string, size: bigint, lastModified: string>>"
# ISO 8601 date-time with an offset or Z, seconds with an optional fraction of up to six digits.
ISO_OFFSET = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def _keys() -> Column:
    return F.json_object_keys("body")


def _is_json(body: Column) -> Column:
    """Whether the text is one JSON value and nothing else: alone in brackets it makes an array of one."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1, F.lit(False))


def page_status(pages: DataFrame) -> DataFrame:
    """Classify each response: 'null', 'malformed', 'error', 'empty' or 'ok', with file count and truncation."""
    parsed = pages.select("page_id", "requested_at", "body", _keys().alias("_k"),
                          F.from_json("body", FILES_SCHEMA).alias("_j"))
    n = F.size("_j.files")
    status = (F.when(F.col("body").isNull(), F.lit("null"))
              .when(~_is_json(F.col("body")), F.lit("malformed"))
              .when(F.col("_k").isNull() & F.get_json_object("body", "$").isNull(), F.lit("malformed"))
              .when(F.col("_k").isNull() | ~F.array_contains("_k", "files") | F.col("_j.files").isNull(),
                    F.lit("error"))
              .when(n == 0, F.lit("empty"))
              .otherwise(F.lit("ok")))
    usable = status.isin("ok", "empty")
    return parsed.select("page_id", "requested_at", status.alias("status"),
                         F.when(usable, n).cast("int").alias("n_files"),
                         F.when(usable, F.col("_j.isTruncated")).alias("truncated"))


def listed_files(pages: DataFrame) -> DataFrame:
    """One row per file element of every usable response, with the page it came from."""
    parsed = pages.where(_is_json(F.col("body"))).select(
        "page_id", "requested_at", F.from_json("body", FILES_SCHEMA).alias("_j"), _keys().alias("_k"))
    usable = parsed.where(F.array_contains("_k", "files") & F.col("_j.files").isNotNull())
    return usable.select("page_id", "requested_at", F.explode("_j.files").alias("f")).select(
        "page_id", "requested_at", F.col("f.filename").alias("filename"), F.col("f.size").alias("size"),
        F.try_to_timestamp(F.col("f.lastModified"), F.lit(ISO_OFFSET)).alias("last_modified"))


def manifest(pages: DataFrame) -> DataFrame:
    """One row per listed file name: size and time from its latest listing, first listing, distinct pages."""
    files = listed_files(pages).where(F.col("filename").isNotNull())
    per_page = (files.groupBy("filename", "page_id")
                .agg(F.min("requested_at").alias("requested_at"),
                     F.max(F.struct("size", "last_modified")).alias("_v")))
    latest = F.max(F.struct("requested_at", "page_id", "_v")).alias("_l")
    return (per_page.groupBy("filename")
            .agg(latest, F.min("requested_at").alias("first_listed_at"), F.count(F.lit(1)).alias("n_pages"))
            .select("filename", F.col("_l._v.size").alias("size"), F.col("_l._v.last_modified").alias("last_modified"),
                    "first_listed_at", "n_pages"))


def next_files(pages: DataFrame, cursor: str, n: int = 10) -> DataFrame:
    """The n smallest distinct file names after ``cursor``, ranked from 1: what to fetch next.

    A global top-n: each task keeps its n smallest names before they meet.
    """
    names = (listed_files(pages).select("filename").where(F.col("filename") > F.lit(cursor)).distinct()
             .orderBy("filename").limit(n))
    return names.withColumn("rank", F.row_number().over(Window.orderBy("filename")).cast("int"))


def cursor_for(prefix: str, day: Column) -> Column:
    """The listing cursor for a day: a prefix followed by ``yyyyMMdd``."""
    return F.concat(F.lit(prefix), F.date_format(day, "yyyyMMdd"))
