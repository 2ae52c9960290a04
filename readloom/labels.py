"""Domain constants for stored values. Matching is case- and whitespace-sensitive."""

# Shelf names and the group category, as the platform stores them.
READ_SHELF = "Lidos"
FAVORITES_SHELF = "Favoritos"
FANTASY_CATEGORY = "Fantasia"

# Post types. A plain post has no type.
REVIEW = "review"
DISCUSSION = "discussion"
POLL = "poll"

# Bounds of the rating scale. Stored ratings may be out of range.
LOWEST_RATING = 1
HIGHEST_RATING = 5
