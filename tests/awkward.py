"""A small platform dataset covering the edge cases its table schemas allow.

All names, addresses and malformed values are synthetic. IDs come from small pools, so keys collide
often. Each foreign key is skewed, with a third of its values on one hot key, and some are orphaned.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "A",
    "Ana",
    "Ana ",
    "ana",
    "Ana, Bia",
    "O'Neil",
    "two\nlines",
    "José",
    "José",
    # These two sort in opposite orders as UTF-8 bytes and as UTF-16 code units.
    "～",
    "\U0001f4da",
]
EDGE_CASE_ISBNS = [
    "",
    " ",
    "123",
    "9780306406157",
    "978-0-306-40615-7",
    "978 0306406157",
    "9780306406158",
    "9780306406157\n",
    "٩" * 13,
    "～",
    "\U0001f4da",
]
GENRES = ["Fantasia", "fantasia", "Terror", "Poesia", "", "Ficção", "～", "\U0001f4da"]
SHELVES = ["Lidos"] * 6 + ["Favoritos"] * 3 + ["lidos", "Lidos ", "", "Férias/praia"]
POST_KINDS = ["review"] * 4 + ["discussion", "Review", None]
CATEGORIES = [
    "Fantasia",
    "Fantasia",
    "fantasia",
    "Fantasia ",
    None,
    "Terror",
    "",
    "Terror",
]

USERS = [1, 0, -7, 2**40, *range(2, 38)]
ISBNS = [f"{number:013d}" for number in range(1, 16)] + EDGE_CASE_ISBNS
BOOKCASES = [*range(1, 60), 0, -1]
GROUPS = ["G1", "G2", "g1", "G1 ", "", "G3", "～", "\U0001f4da"]
CHALLENGES = list(range(1, 91))
POSTS = list(range(1, 401))
BATCHES = [-2, 0, 1, 2, 5, 9]


class RandomDataGenerator(random.Random):
    def pointer(self, keys: list, orphan_key: object, nullable: bool = True) -> object:
        rand = self.random()
        if rand < 0.05:
            return None if nullable else orphan_key
        return (
            orphan_key if rand < 0.08 else keys[0] if rand < 0.41 else self.choice(keys)
        )

    def pointers(self, keys: list, orphan_key: object, max_count: int) -> list | None:
        if self.random() < 0.1:
            return None
        return [
            self.pointer(keys, orphan_key) for _ in range(self.randint(0, max_count))
        ]

    def day(self) -> date | None:
        if self.random() < 0.08:
            return self.choice([None, None, date(1970, 1, 1), date(2052, 2, 29)])
        return date(2025, 6, 30) + timedelta(days=20 * self.randint(-40, 6))

    def entry_key(self, nullable: bool = False) -> tuple:
        shelf = None if nullable and self.random() < 0.03 else self.choice(SHELVES)
        return (
            self.pointer(BOOKCASES, 999, nullable),
            self.pointer(ISBNS, "gone", nullable),
            shelf,
        )

    def instant(self) -> datetime | None:
        if self.random() < 0.03:
            return None
        start = self.choice([datetime(2025, 7, 1)] * 20 + [datetime(1969, 12, 31)])
        offset = timedelta(
            minutes=15 * self.randint(0, 250), microseconds=self.choice([0, 0, 1])
        )
        return (start + offset).replace(tzinfo=timezone.utc)


def _generate_changes(
    rng: RandomDataGenerator, existing_keys: list[tuple]
) -> list[tuple]:
    """Generate inserts and updates that often share keys, including some duplicate deliveries."""
    rows = []
    recent_keys = rng.sample(existing_keys, 30)
    for change_id in rng.sample(range(1000), 500):
        key = (
            rng.choice(recent_keys)
            if rng.random() < 0.35
            else rng.entry_key(nullable=True)
        )
        rand = rng.random()
        if rand < 0.4:
            old_key = (None, None, None)
        elif rand < 0.5:
            old_key = rng.choice([key, rng.entry_key(nullable=True)])
        else:
            old_key = rng.choice(recent_keys if rand < 0.85 else existing_keys)
        rows.append(
            (change_id, rng.choice(BATCHES), rng.instant(), *key, rng.day(), *old_key)
        )
        recent_keys.append(key)
    return rows + rng.sample(rows, 40)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every table, keyed by table name."""
    rng = RandomDataGenerator(seed)

    def random_text() -> str | None:
        return rng.choice(EDGE_CASE_TEXTS)

    def random_user_id(nullable: bool = True) -> int | None:
        return rng.pointer(USERS, 999, nullable)

    def random_line_item() -> dict | None:
        quantity = rng.choice([None, 0, -2, 1, 1, 2, 2**31 - 1])
        line_item = {"isbn": rng.pointer(ISBNS, "gone"), "quantity": quantity}
        return rng.choice([None] + [line_item] * 9)

    entries = {rng.entry_key(): rng.day() for _ in range(2500)}
    enrollments = {
        (rng.pointer(CHALLENGES, 999, False), random_user_id(False)) for _ in range(400)
    }
    enrollments |= {(challenge_id, 1) for challenge_id in CHALLENGES}
    poll_by_option = {
        option_id: rng.pointer(POSTS[:40], 999, False) for option_id in range(80)
    }
    return {
        "users": [
            (
                user_id,
                random_text(),
                rng.choice([None, "shared@example.org", "no-at-sign"]),
                rng.random() < 0.25,
                random_text(),
                rng.pointers(ISBNS, "gone", 5),
                rng.pointers(GROUPS, "gone", 9),
            )
            for user_id in [*USERS, 500, 501, 502]
        ],
        "books": [
            (isbn, random_text(), rng.pointers(GENRES, "Raro", 4))
            for isbn in [*ISBNS, "unread"]
        ],
        "bookcases": [(bookcase_id, random_user_id()) for bookcase_id in BOOKCASES],
        "shelf_entries": [(*key, added_on) for key, added_on in entries.items()],
        "shelf_changes": _generate_changes(rng, list(entries)),
        "challenges": [
            (
                challenge_id,
                rng.choice([None, -1, 0, 1, 2, 3, 5, 8, 10, 2**31 - 1]),
                rng.day(),
                rng.pointer(GROUPS, "gone"),
            )
            for challenge_id in [*CHALLENGES, 500]
        ],
        "enrollments": [
            (*key, rng.day(), rng.choice([None, None, None, 0, 1, 3, 7, 2**62]))
            for key in sorted(enrollments)
        ],
        "reader_groups": list(zip(GROUPS, EDGE_CASE_TEXTS[:4] * 2, CATEGORIES)),
        "posts": [
            (
                post_id,
                random_user_id(),
                "poll" if post_id < 30 else rng.choice(POST_KINDS),
                rng.pointer(ISBNS, "gone"),
                rng.choice([None, 0, 1, 2, 3, 4, 5, 5, 10]),
                random_text(),
                rng.pointers(GROUPS, "gone", 4),
            )
            for post_id in POSTS
        ],
        "poll_votes": [
            (option_id, post_id, voter_id)
            for option_id, post_id in poll_by_option.items()
            for voter_id in [random_user_id() for _ in range(rng.choice([0, 1, 4, 9]))]
            or [None]
        ],
        "follows": [(random_user_id(False), random_user_id(False)) for _ in range(220)],
        "purchases": [
            (
                purchase_id,
                random_user_id(),
                rng.choice(
                    [None] + [[random_line_item() for _ in range(purchase_id % 7)]] * 9
                ),
            )
            for purchase_id in range(120)
        ],
    }
