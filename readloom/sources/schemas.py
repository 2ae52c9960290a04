"""Schema definitions for the platform's tables and their normalized relations."""

from __future__ import annotations

from typing import NamedTuple

# Job input tables. Subtypes are flattened into their parent, and most relationships are arrays.
TABLES = {
    "users": (
        "user_id BIGINT, user_name STRING, email STRING, is_author BOOLEAN, nationality STRING, "
        "authored_isbns ARRAY<STRING>, group_ids ARRAY<STRING>"
    ),
    "books": "isbn STRING, title STRING, genres ARRAY<STRING>",
    "bookcases": "bookcase_id BIGINT, user_id BIGINT",
    "shelf_entries": "bookcase_id BIGINT, isbn STRING, shelf STRING, added_on DATE",
    "shelf_changes": (
        "change_id BIGINT, batch_no INT, changed_at TIMESTAMP, "
        "bookcase_id BIGINT, isbn STRING, shelf STRING, added_on DATE, "
        "old_bookcase_id BIGINT, old_isbn STRING, old_shelf STRING"
    ),
    "challenges": "challenge_id BIGINT, goal INT, end_date DATE, group_id STRING",
    "enrollments": "challenge_id BIGINT, user_id BIGINT, start_date DATE, recorded_books BIGINT",
    "reader_groups": "group_id STRING, group_name STRING, category STRING",
    "posts": (
        "post_id BIGINT, user_id BIGINT, kind STRING, isbn STRING, rating INT, question STRING, "
        "group_ids ARRAY<STRING>"
    ),
    "poll_votes": "option_id BIGINT, post_id BIGINT, user_id BIGINT",
    "follows": "follower_id BIGINT, followed_id BIGINT",
    "purchases": (
        "purchase_id BIGINT, user_id BIGINT, line_items ARRAY<STRUCT<isbn: STRING, quantity: INT>>"
    ),
}

ENTRY_KEY = ["bookcase_id", "isbn", "shelf"]
OLD_ENTRY_KEY = ["old_bookcase_id", "old_isbn", "old_shelf"]
ENROLLMENT_KEY = ["challenge_id", "user_id"]

# The jobs assume these keys are unique and non-null. Other tables may contain duplicates.
PRIMARY_KEYS = {
    "users": ["user_id"],
    "books": ["isbn"],
    "bookcases": ["bookcase_id"],
    "shelf_entries": ENTRY_KEY,
    "challenges": ["challenge_id"],
    "enrollments": ENROLLMENT_KEY,
    "reader_groups": ["group_id"],
    "posts": ["post_id"],
    "purchases": ["purchase_id"],
}

# A column name has the same type in every relation.
COLUMN_TYPES = {
    "added_on": "DATE",
    "bookcase_id": "BIGINT",
    "books_read": "BIGINT",
    "category": "STRING",
    "challenge_id": "BIGINT",
    "email": "STRING",
    "end_date": "DATE",
    "followed_id": "BIGINT",
    "follower_id": "BIGINT",
    "genre": "STRING",
    "goal": "INT",
    "group_id": "STRING",
    "group_name": "STRING",
    "isbn": "STRING",
    "nationality": "STRING",
    "option_id": "BIGINT",
    "post_id": "BIGINT",
    "purchase_id": "BIGINT",
    "quantity": "BIGINT",
    "question": "STRING",
    "rating": "INT",
    "shelf": "STRING",
    "start_date": "DATE",
    "title": "STRING",
    "user_id": "BIGINT",
    "user_name": "STRING",
}


class Relation(NamedTuple):
    """A flat table with a unique, non-null key."""

    key: list[str]
    attributes: list[str]

    @property
    def columns(self) -> list[str]:
        return self.key + self.attributes


# The same data, normalized as it would be in a relational database.
RELATIONS = {
    "users": Relation(["user_id"], ["user_name", "email"]),
    "authors": Relation(["user_id"], ["nationality"]),
    "books": Relation(["isbn"], ["title"]),
    "genres": Relation(["genre"], []),
    "book_genres": Relation(["isbn", "genre"], []),
    "author_books": Relation(["user_id", "isbn"], []),
    "bookcases": Relation(["bookcase_id"], ["user_id"]),
    "shelf_entries": Relation(ENTRY_KEY, ["added_on"]),
    "reader_groups": Relation(["group_id"], ["group_name", "category"]),
    "memberships": Relation(["user_id", "group_id"], []),
    "posts": Relation(["post_id"], ["user_id"]),
    "post_groups": Relation(["post_id", "group_id"], []),
    "reviews": Relation(["post_id"], ["isbn", "rating"]),
    "discussions": Relation(["post_id"], []),
    "polls": Relation(["post_id"], ["question"]),
    "poll_options": Relation(["option_id", "post_id"], []),
    "votes": Relation(["user_id", "option_id"], []),
    "follows": Relation(["follower_id", "followed_id"], []),
    "purchases": Relation(["purchase_id"], ["user_id"]),
    "purchase_items": Relation(["purchase_id", "isbn"], ["quantity"]),
    "challenges": Relation(["challenge_id"], ["goal", "end_date", "group_id"]),
    "enrollments": Relation(ENROLLMENT_KEY, ["start_date"]),
    "completions": Relation(ENROLLMENT_KEY, ["books_read"]),
}


class Reference(NamedTuple):
    """A nullable foreign key from ``columns`` to ``target_columns`` of the ``target`` relation."""

    columns: list[str]
    target: str
    target_columns: list[str]


def _reference_to(target: str, *columns: str) -> Reference:
    return Reference(
        list(columns or RELATIONS[target].key), target, RELATIONS[target].key
    )


REFERENCES = {
    "authors": [_reference_to("users")],
    "book_genres": [_reference_to("books"), _reference_to("genres")],
    "author_books": [_reference_to("authors"), _reference_to("books")],
    "bookcases": [_reference_to("users")],
    "shelf_entries": [_reference_to("bookcases"), _reference_to("books")],
    "memberships": [_reference_to("users"), _reference_to("reader_groups")],
    "posts": [_reference_to("users")],
    "post_groups": [_reference_to("posts"), _reference_to("reader_groups")],
    "reviews": [_reference_to("posts"), _reference_to("books")],
    "discussions": [_reference_to("posts")],
    "polls": [_reference_to("posts")],
    "poll_options": [_reference_to("polls")],
    "votes": [
        _reference_to("users"),
        Reference(["option_id"], "poll_options", ["option_id"]),
    ],
    "follows": [
        _reference_to("users", "follower_id"),
        _reference_to("users", "followed_id"),
    ],
    "purchases": [_reference_to("users")],
    "purchase_items": [_reference_to("purchases"), _reference_to("books")],
    "challenges": [_reference_to("reader_groups")],
    "enrollments": [_reference_to("challenges"), _reference_to("users")],
    "completions": [_reference_to("enrollments")],
}
