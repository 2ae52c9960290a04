WITH RECURSIVE firsts AS (
    SELECT isbn, user_id, min(added_on) AS read_on FROM (${_readings}) GROUP BY ALL
), sourced AS MATERIALIZED (
    SELECT r.*, (
        SELECT s.user_id FROM follows f JOIN firsts s ON s.user_id = f.followed_id
        WHERE f.follower_id = r.user_id AND s.isbn = r.isbn AND s.read_on < r.read_on
        ORDER BY s.read_on DESC, s.user_id LIMIT 1
    ) AS source_id
    FROM firsts r
), traced AS (
    SELECT *, user_id AS origin_id, 0 AS hops FROM sourced WHERE source_id IS NULL
    UNION ALL
    SELECT s.*, t.origin_id, t.hops + 1
    FROM sourced s JOIN traced t ON t.isbn = s.isbn AND t.user_id = s.source_id
)
SELECT *, count(*) OVER (PARTITION BY isbn, origin_id) AS cascade_size FROM traced
