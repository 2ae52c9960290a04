"""Build repaired copies of the platform's tables to fix issues found by the audits."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readloom.functions.columns import distinct_elements, or_zero
from readloom.functions.frames import attach, union_all
from readloom.functions.isbn import has_thirteen_digits, strip_separators
from readloom.functions.sieves import sparse_join
from readloom.operators import facts
from readloom.sources.concurrency import run_concurrently
from readloom.sources.platform import Platform
from readloom.sources.schemas import ENTRY_KEY, REFERENCES
from readloom.sources.scratch import materialize

QUARANTINE_SUFFIX = "_quarantine"
MERGED_ISBNS = "merged_isbns"


def quarantine_orphans(relations: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Split each relation into valid and quarantined rows based on referential integrity.

    A row is valid if all its non-null foreign keys reference valid rows. Other rows are returned
    under ``NAME_quarantine``, where ``missing`` lists the foreign keys whose parent row never
    existed and ``removed`` lists those whose parent row is itself quarantined. Parent relations are
    validated first. Only distinct foreign key values are looked up, which avoids shuffling the
    valid majority of rows.
    """
    spark = relations["users"].sparkSession
    validated: dict[str, DataFrame] = {}
    dependencies = {
        name: [ref.target for ref in REFERENCES.get(name, [])] for name in relations
    }
    sorter = TopologicalSorter(dependencies)
    sorter.prepare()
    while ready := sorter.get_ready():
        validated |= run_concurrently(
            spark,
            {n: partial(_check_references, n, relations[n], validated) for n in ready},
        )
        sorter.done(*ready)
    valid_tables = {
        name: validated[name].filter(_is_valid()).drop("missing", "removed")
        for name in relations
    }
    return valid_tables | {
        name + QUARANTINE_SUFFIX: validated[name].filter(~_is_valid())
        for name in REFERENCES
    }


def quarantine_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count ``kept``, ``orphaned`` and ``cascaded`` rows per ``relation``.

    ``tables`` is the output of ``quarantine_orphans``. A quarantined row counts as ``cascaded``
    only if none of its parent rows are missing.
    """
    failure_reason = F.when(F.size("missing") > 0, "orphaned").otherwise("cascaded")
    statuses = union_all(
        df.select(
            F.lit(name.removesuffix(QUARANTINE_SUFFIX)).alias("relation"),
            (
                failure_reason if name.endswith(QUARANTINE_SUFFIX) else F.lit("kept")
            ).alias("fate"),
        )
        for name, df in tables.items()
    )
    names = [name for name in tables if not name.endswith(QUARANTINE_SUFFIX)]
    all_relations = statuses.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(names))
    )
    counts = [
        F.count_if(F.col("fate") == status).alias(status)
        for status in ("kept", "orphaned", "cascaded")
    ]
    return (
        union_all([statuses, all_relations.toDF("relation")])
        .groupBy("relation")
        .agg(*counts)
    )


def _is_valid() -> Column:
    return F.size("missing") + F.size("removed") == 0


def _check_references(
    name: str, rows: DataFrame, judged: Mapping[str, DataFrame]
) -> DataFrame:
    input_rows = rows
    empty_array = F.array().cast("array<string>")
    rows = rows.withColumns({"missing": empty_array, "removed": empty_array})
    if name not in REFERENCES:
        return rows
    for fk_cols, parent, parent_cols in REFERENCES[name]:
        parent_keys = (
            judged[parent].select(*parent_cols, _is_valid()).toDF(*fk_cols, "is_kept")
        )
        violations = materialize(
            union_all(
                [
                    parent_keys,
                    input_rows.select(*fk_cols, F.lit(True).alias("is_named")).dropna(),
                ]
            )
            .groupBy(*fk_cols)
            .agg(
                F.bool_or("is_kept").alias("is_kept"),
                F.bool_or("is_named").alias("is_named"),
            )
            .filter(F.col("is_named") & ~F.col("is_kept").eqNullSafe(True))
            .select(*fk_cols, F.col("is_kept").isNotNull().alias("existed"))
        )
        label, parent_existed = f"{', '.join(fk_cols)} -> {parent}", F.col("existed")
        conditions = {"missing": ~parent_existed, "removed": parent_existed}
        violation_cols = {
            kind: F.when(condition, F.array_append(kind, label)).otherwise(F.col(kind))
            for kind, condition in conditions.items()
        }
        rows = (
            sparse_join(rows, violations, fk_cols, "left")
            .withColumns(violation_cols)
            .drop("existed")
        )
    return materialize(rows.select(*input_rows.columns, "missing", "removed"))


def merge_books(platform: Platform) -> dict[str, DataFrame]:
    """Deduplicate books by normalized 13-digit ISBN and update the tables that reference them.

    The surviving record has the shortest ISBN string, with ties broken lexicographically. It keeps
    its title and takes the union of the duplicates' genres. ``merged_isbns`` maps each removed
    ``isbn`` to its ``survivor``.
    """
    books = platform.books
    normalized = books.select("isbn", strip_separators("isbn").alias("digits"))
    normalized = normalized.filter(has_thirteen_digits("digits"))
    survivor_isbn = F.min(F.struct(F.length("isbn"), "isbn"))["isbn"].alias("survivor")
    isbn_mapping = attach(
        normalized, normalized.groupBy("digits").agg(survivor_isbn), "digits"
    )
    isbn_mapping = materialize(
        isbn_mapping.filter("isbn != survivor").select("isbn", "survivor")
    )

    merged_genres = facts.explode_genres(books.join(isbn_mapping, "isbn")).groupBy(
        F.col("survivor").alias("isbn")
    )
    merged_genres = merged_genres.agg(
        F.sort_array(F.collect_set("genre")).alias("gained")
    )
    genres = F.coalesce(F.array_union(distinct_elements("genres"), "gained"), "genres")
    survivors = books.join(isbn_mapping, "isbn", "left_anti").join(
        merged_genres, "isbn", "left"
    )

    def remap_isbn(isbn: Column) -> Column:
        return F.coalesce(F.try_element_at("renames", isbn), isbn)

    authored_isbns = F.transform("authored_isbns", remap_isbn)
    line_items = F.transform(
        "line_items", lambda line: line.withField("isbn", remap_isbn(line.isbn))
    )
    users = _with_isbn_mapping(
        platform.users, "user_id", "authored_isbns", isbn_mapping
    )
    purchases = _with_isbn_mapping(
        platform.purchases, "purchase_id", "line_items.isbn", isbn_mapping
    )
    return {
        MERGED_ISBNS: isbn_mapping,
        "books": survivors.withColumn("genres", genres).drop("gained"),
        "shelf_entries": _merge_entries(platform.shelf_entries, isbn_mapping),
        "posts": _remap_isbns(platform.posts, isbn_mapping),
        "users": users.withColumn("authored_isbns", authored_isbns).drop("renames"),
        "purchases": purchases.withColumn("line_items", line_items).drop("renames"),
    }


def merged_book_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count ISBN variants, genres and referencing rows per book in the ``merge_books`` output."""
    sources = {
        "spellings": tables[MERGED_ISBNS].select(F.col("survivor").alias("isbn")),
        "entries": tables["shelf_entries"],
        "total_reviews": facts.get_reviews(tables["posts"]),
        "total_authors": facts.get_author_books(tables["users"]),
        "purchase_lines": facts.explode_purchase_lines(tables["purchases"]),
    }
    counts = (
        union_all(
            df.select("isbn", F.lit(metric).alias("use"))
            for metric, df in sources.items()
        )
        .groupBy("isbn")
        .agg(*(F.count_if(F.col("use") == metric).alias(metric) for metric in sources))
    )
    return (
        tables["books"]
        .join(counts, "isbn", "left")
        .select(
            "isbn",
            "title",
            (or_zero("spellings") + 1).alias("spellings"),
            F.size(distinct_elements("genres")).cast("long").alias("total_genres"),
            *map(or_zero, list(sources)[1:]),
        )
    )


def _remap_isbns(rows: DataFrame, isbn_mapping: DataFrame) -> DataFrame:
    joined = rows.join(isbn_mapping, "isbn", "left")
    return joined.withColumn("isbn", F.coalesce("survivor", "isbn")).select(
        *rows.columns
    )


def _merge_entries(entries: DataFrame, isbn_mapping: DataFrame) -> DataFrame:
    """Remap ISBNs and deduplicate shelf entries, keeping the earliest ``added_on``.

    Only entries of merged books can have key collisions, so only those are aggregated.
    """
    affected_isbns = isbn_mapping.select(
        F.explode(F.array("isbn", "survivor")).alias("isbn")
    )
    remapped = _remap_isbns(
        entries.join(affected_isbns, "isbn", "left_semi"), isbn_mapping
    )
    deduplicated = remapped.groupBy(*ENTRY_KEY).agg(F.min("added_on").alias("added_on"))
    return deduplicated.unionByName(entries.join(affected_isbns, "isbn", "left_anti"))


def _with_isbn_mapping(
    rows: DataFrame, key: str, isbns_col: str, isbn_mapping: DataFrame
) -> DataFrame:
    """Add a ``renames`` map column from each removed ISBN in ``isbns_col`` to its survivor."""
    matched = rows.select(
        key, F.explode(distinct_elements(isbns_col)).alias("isbn")
    ).join(isbn_mapping, "isbn")
    renames = F.map_from_entries(F.collect_list(F.struct("isbn", "survivor")))
    return rows.join(matched.groupBy(key).agg(renames.alias("renames")), key, "left")
