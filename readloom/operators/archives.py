"""Export each user's data as a single JSON document for data portability.

    {"user": {...}, "bookcases": [{"bookcase": {...}, "entries": [...]}], "posts": [...], ...}

Documents are never assembled in memory. Rows are partitioned by owner in one shuffle, and only then
serialized to JSON *fragments*. The fragments are sorted and written with a space separator, which
JSON ignores, so an account of any size is streamed to its file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readloom.functions.frames import row_counts, repartition_for_fan_out, union_all
from readloom.operators import facts
from readloom.sources.platform import Platform
from readloom.sources.pruning import MAX_BROADCAST_BYTES
from readloom.sources.schemas import TABLES
from readloom.sources.scratch import materialize_with_metrics, scratch_scope

_ENTRY_SCHEMA = f"STRUCT<{TABLES['shelf_entries']}, title STRING>"

# The document's array fields, in output order, mapped to their element types.
SECTIONS = {
    "bookcases": f"STRUCT<bookcase STRUCT<{TABLES['bookcases']}>, entries ARRAY<{_ENTRY_SCHEMA}>>",
    "posts": f"STRUCT<{TABLES['posts']}>",
    "purchases": f"STRUCT<{TABLES['purchases']}>",
    "enrollments": f"STRUCT<{TABLES['enrollments']}>",
    "votes": f"STRUCT<{TABLES['poll_votes']}>",
    "followed": "BIGINT",
}

# Above this row count the output exceeds 100 MB, so it is compressed by default.
MOST_UNCOMPRESSED_ROWS = 1_000_000

# Tables whose rows are packed into a struct for the shuffle, and the full list of exported tables.
_NESTED_TABLES = ("users", "posts", "purchases", "enrollments", "poll_votes")
_SOURCE_TABLES = ("shelf_entries", "bookcases", "follows", *_NESTED_TABLES)

_SECTION_INDEX = {name: index for index, name in enumerate(["user", *SECTIONS, "end"])}
_OPENING, _ITEM, _CLOSING = range(3)

_ROWS_PER_TASK = 2_000_000
_POPULAR_BOOKS = 200_000
_POPULARITY_SAMPLE_SIZE = 4_000_000

# Low bits of monotonically_increasing_id() that hold a row's position within its partition.
_POSITION_BITS = 33


def write_archives(platform: Platform, path: str, compress: bool | None = None) -> None:
    """Write one JSON line per user to the new directory ``path``.

    All columns, nulls and array elements are preserved. Votes and follows are deduplicated, and
    rows of unknown users are dropped. ``compress`` controls gzip compression; by default it is
    enabled when the total row count exceeds ``MOST_UNCOMPRESSED_ROWS``.
    """
    table_counts = dict(
        row_counts(
            {name: platform.read(name) for name in _SOURCE_TABLES}, "table"
        ).collect()
    )
    total_rows = sum(table_counts.values())
    if compress is None:
        compress = total_rows > MOST_UNCOMPRESSED_ROWS
    with scratch_scope(platform.spark):
        popular_df = _get_popular_titles(platform, table_counts["shelf_entries"])
        partitioned_df = _partition_by_owner(
            platform, popular_df, tasks=-(-total_rows // _ROWS_PER_TASK)
        )
        writer = _add_json_delimiters(
            _build_json_fragments(platform, partitioned_df)
        ).write.option("maxRecordsPerFile", 0)
        writer.text(path, compression="gzip" if compress else None, lineSep=" ")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the documents written by ``write_archives``, failing on any malformed record."""
    array_fields = ", ".join(
        f"{name} ARRAY<{element_type}>" for name, element_type in SECTIONS.items()
    )
    return spark.read.json(
        path, f"user STRUCT<{TABLES['users']}>, {array_fields}", mode="FAILFAST"
    )


def summarize_archives(archives_df: DataFrame) -> DataFrame:
    """Return each document's owner, item counts by type, and latest shelf entry date."""

    def size_or_zero(array_col: Column | str) -> Column:
        return F.greatest(F.size(array_col), F.lit(0)).cast("long")

    entries = F.flatten("bookcases.entries")
    line_count = F.aggregate(
        "purchases.line_items",
        F.lit(0).cast("long"),
        lambda acc, items: acc + size_or_zero(items),
    )
    return archives_df.select(
        "user.user_id",
        "user.user_name",
        size_or_zero("bookcases").alias("total_bookcases"),
        size_or_zero(entries).alias("total_entries"),
        size_or_zero(F.array_compact(entries["title"])).alias("titled_entries"),
        F.array_max(entries["added_on"]).alias("last_added_on"),
        size_or_zero("posts").alias("total_posts"),
        size_or_zero("purchases").alias("total_purchases"),
        line_count.alias("total_lines"),
        size_or_zero("enrollments").alias("total_enrollments"),
        size_or_zero("votes").alias("total_votes"),
        size_or_zero("followed").alias("total_followed"),
    )


def _get_popular_titles(platform: Platform, entries: int) -> DataFrame:
    """Return the ``isbn`` and ``popular_title`` of the most frequently shelved books.

    The result is empty if it would be too large to broadcast. Estimating popularity from a sample
    is sufficient, as it only determines which join supplies an entry's title.
    """
    sample_fraction = min(1.0, _POPULARITY_SAMPLE_SIZE / max(entries, 1))
    counts_df = (
        platform.shelf_entries.select("isbn")
        .sample(sample_fraction, seed=0)
        .groupBy("isbn")
        .count()
    )
    top_isbns_df = (
        counts_df.orderBy(F.desc("count"), "isbn").limit(_POPULAR_BOOKS).select("isbn")
    )
    books_df = platform.books.select("isbn", F.col("title").alias("popular_title"))
    row_bytes = F.octet_length(F.concat_ws("", *books_df.columns))
    popular_df, total_bytes = materialize_with_metrics(
        books_df.join(F.broadcast(top_isbns_df), "isbn"), F.sum(row_bytes)
    )
    return (
        popular_df if (total_bytes or 0) <= MAX_BROADCAST_BYTES else popular_df.limit(0)
    )


def _partition_by_owner(
    platform: Platform, popular_df: DataFrame, tasks: int
) -> DataFrame:
    """Union the exported tables, tagged with their ``source`` index, and repartition by user.

    Entries for books in ``popular_df`` skip the shuffle by ISBN and get their titles from a
    broadcast join after repartitioning.
    """
    popular_isbns_df = F.broadcast(popular_df.select("isbn"))
    popular_entries_df, other_entries_df = (
        facts.with_owner(
            platform.shelf_entries.join(popular_isbns_df, "isbn", join_type),
            platform.bookcases,
        )
        for join_type in ("left_semi", "left_anti")
    )
    other_entries_df = other_entries_df.join(
        platform.books.select("isbn", "title"), "isbn", "left"
    )
    tables = {
        "shelf_entries": union_all([other_entries_df, popular_entries_df]),
        "bookcases": platform.bookcases,
        "follows": platform.follows.select(
            F.col("follower_id").alias("user_id"), "followed_id"
        ),
    }
    for name in _NESTED_TABLES:
        df = platform.read(name)
        tables[name] = df.select(
            "user_id", F.struct(*df.drop("user_id").columns).alias(name)
        )
    df = union_all(
        tables[name].withColumn("source", F.lit(index))
        for index, name in enumerate(_SOURCE_TABLES)
    )
    return (
        repartition_for_fan_out(df.dropna(subset="user_id"), "user_id", tasks=tasks)
        .join(F.broadcast(popular_df), "isbn", "left")
        .withColumn("title", F.coalesce("title", "popular_title"))
    )


def _row_to_json(platform: Platform, table_name: str) -> Column:
    """Serialize a ``_partition_by_owner`` row that came from ``table_name`` to JSON."""
    if table_name == "follows":
        return F.col("followed_id").cast("string")
    columns = platform.read(table_name).columns
    if table_name == "shelf_entries":
        columns = [*columns, "title"]
    elif table_name in _NESTED_TABLES:
        columns = [
            column if column == "user_id" else f"{table_name}.{column}"
            for column in columns
        ]
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def _build_json_fragments(platform: Platform, df: DataFrame) -> DataFrame:
    """Explode rows into JSON ``text`` fragments with their ``user_id`` and sort keys.

    ``is_value`` marks fragments that start an array element.
    """

    def build_template(
        section: str, kind: int, prefix: str, suffix: str | None = None
    ) -> Column:
        """Build a template that wraps a row's JSON, or emits only ``prefix`` if ``suffix`` is None."""
        is_value = section in SECTIONS and suffix is not None
        return F.struct(
            *map(F.lit, (_SECTION_INDEX[section], kind, is_value, prefix, suffix))
        ).cast(
            "STRUCT<section INT, kind INT, is_value BOOLEAN, before STRING, after STRING>"
        )

    section_headers = {
        name: "]" * (_SECTION_INDEX[name] > 1) + f',"{name}":[' for name in SECTIONS
    }
    templates = {
        "users": [
            build_template("user", _OPENING, '{"user":', ""),
            *(
                build_template(name, _OPENING, header)
                for name, header in section_headers.items()
            ),
            build_template("end", _CLOSING, "]}"),
        ],
        "bookcases": [
            build_template("bookcases", _OPENING, '{"bookcase":', ',"entries":['),
            build_template("bookcases", _CLOSING, "]}"),
        ],
        "shelf_entries": [build_template("bookcases", _ITEM, "", "")],
        "posts": [build_template("posts", _ITEM, "", "")],
        "purchases": [build_template("purchases", _ITEM, "", "")],
        "enrollments": [build_template("enrollments", _ITEM, "", "")],
        "poll_votes": [build_template("votes", _ITEM, "", "")],
        "follows": [build_template("followed", _ITEM, "", "")],
    }
    source = F.col("source")
    json_exprs = (
        F.when(source == index, _row_to_json(platform, name))
        for index, name in enumerate(_SOURCE_TABLES)
    )
    row_templates = F.array(*(F.array(*templates[name]) for name in _SOURCE_TABLES))[
        source
    ]
    text = F.when(F.isnull("after"), F.col("before")).otherwise(
        F.concat("before", "json", "after")
    )
    return (
        df.select(
            "user_id", "bookcase_id", source, F.coalesce(*json_exprs).alias("json")
        )
        .select("*", F.inline(row_templates))
        .select(
            "user_id", "section", "bookcase_id", "kind", "is_value", text.alias("text")
        )
    )


def _add_json_delimiters(fragments_df: DataFrame) -> DataFrame:
    """Sort fragments, adding commas between array elements and newlines between users.

    Fragments of unknown users are dropped, and votes and follows are deduplicated.
    """
    section, text = F.col("section"), F.col("text")
    user_window = Window.partitionBy("user_id").orderBy(
        section, "bookcase_id", "kind", text
    )
    running_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    previous_text = F.lag(text).over(user_window)
    needs_comma = F.col("is_value") & ~previous_text.endswith("[")
    needs_dedup = F.col("is_value") & section.isin(
        _SECTION_INDEX["votes"], _SECTION_INDEX["followed"]
    )
    is_duplicate = needs_dedup & text.eqNullSafe(previous_text)
    delimited_df = fragments_df.select(
        section,
        F.concat(F.when(needs_comma, ",").otherwise(""), text).alias("text"),
        ((F.min(section).over(running_window) == 0) & ~is_duplicate).alias("is_kept"),
    )
    is_after_first_row = F.monotonically_increasing_id() % (1 << _POSITION_BITS) > 0
    line_break = F.when((section == 0) & F.col("is_later"), "\n").otherwise("")
    valid_df = delimited_df.filter("is_kept").withColumn("is_later", is_after_first_row)
    return valid_df.select(F.concat(line_break, text))
