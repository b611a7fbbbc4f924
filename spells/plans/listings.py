"""Jobs over the file-listing responses (table ``listing_pages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spells.session import read_table
from spells.sources import listings as L


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_pages")


def listing_page_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing response classified as ok, empty, error, malformed or null."""
    return L.page_status(_pages(spark, data_dir))


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One manifest row per listed file name."""
    return L.manifest(_pages(spark, data_dir))


def select_new_files(spark: SparkSession, data_dir: str, cursor: str = "TENMIN_OBS_L2_20160101",
                     n: int = 10) -> DataFrame:
    """The next n files after the cursor, in fetch order."""
    return L.next_files(_pages(spark, data_dir), cursor, n)


_USABLE = """SELECT page_id, requested_at, body FROM listing_pages
WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
  AND json_type(json_extract(body, '$.files')) = 'ARRAY'"""

_FILES = f"""SELECT page_id, requested_at, f->>'filename' AS filename, CAST(f->>'size' AS BIGINT) AS size,
       coalesce(try_strptime(regexp_replace(f->>'lastModified', 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S%z'),
                try_strptime(regexp_replace(f->>'lastModified', 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S.%f%z'))
         AS last_modified
FROM (SELECT page_id, requested_at, unnest(json_extract(body, '$.files[*]')) AS f FROM ({_USABLE}))"""

LISTING_PAGE_STATUS_SQL = """SELECT page_id, requested_at, status,
       CASE WHEN status IN ('ok', 'empty') THEN CAST(json_array_length(json_extract(body, '$.files')) AS INTEGER) END
         AS n_files,
       CASE WHEN status IN ('ok', 'empty') THEN CAST(json_extract(body, '$.isTruncated') AS BOOLEAN) END AS truncated
FROM (
  SELECT *, CASE WHEN body IS NULL THEN 'null'
                 WHEN NOT json_valid(body) THEN 'malformed'
                 WHEN json_type(body) <> 'OBJECT' OR json_type(json_extract(body, '$.files')) IS DISTINCT FROM 'ARRAY'
                   THEN 'error'
                 WHEN json_array_length(json_extract(body, '$.files')) = 0 THEN 'empty'
                 ELSE 'ok' END AS status
  FROM listing_pages)"""

FILE_MANIFEST_SQL = f"""WITH f AS ({_FILES}),
r AS (SELECT *, row_number() OVER (PARTITION BY filename ORDER BY requested_at DESC, page_id DESC,
                                   size DESC NULLS LAST, last_modified DESC NULLS LAST) AS rn FROM f
      WHERE filename IS NOT NULL)
SELECT filename, max(CASE WHEN rn = 1 THEN size END) AS size, max(CASE WHEN rn = 1 THEN last_modified END)
         AS last_modified,
       min(requested_at) AS first_listed_at, count(DISTINCT page_id) AS n_pages
FROM r GROUP BY filename"""

SELECT_NEW_FILES_SQL = f"""SELECT filename, CAST(row_number() OVER (ORDER BY filename) AS INTEGER) AS rank FROM (
  SELECT DISTINCT filename FROM ({_FILES}) WHERE filename > 'TENMIN_OBS_L2_20160101'
  ORDER BY filename LIMIT 10)"""
