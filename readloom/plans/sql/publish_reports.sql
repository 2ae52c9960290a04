SELECT 'users_in_all_groups' AS report, count(*) AS row_count FROM (${users_in_all_groups})
UNION ALL SELECT 'multi_genre_authors', count(*) FROM (${multi_genre_authors})
UNION ALL SELECT 'prolific_posters', count(*) FROM (${prolific_posters})
UNION ALL SELECT 'book_popularity_by_genre', count(*) FROM (${book_popularity_by_genre})
UNION ALL SELECT 'high_attainment_challenges', count(*) FROM (${high_attainment_challenges})
UNION ALL SELECT 'active_users_by_followers', count(*) FROM (${active_users_by_followers})
UNION ALL SELECT 'popular_polls', count(*) FROM (${popular_polls})
UNION ALL SELECT 'top_buyers', count(*) FROM (${top_buyers})
UNION ALL SELECT 'most_favorited_books', count(*) FROM (${most_favorited_books})
UNION ALL SELECT 'silent_group_members', count(*) FROM (${silent_group_members})
