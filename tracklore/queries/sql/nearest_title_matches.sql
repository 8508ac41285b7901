WITH titles AS (
    SELECT DISTINCT trim(lower(track_name), $white_space) AS title FROM tracks_raw
), nominees AS (
    SELECT trim(lower(nominee), $white_space) AS wanted FROM awards_raw EXCEPT SELECT * FROM titles
), cut_titles AS (
    SELECT *, left(title, cut - 1) || substr(title, cut + 1) AS rest
    FROM (SELECT title, unnest(range(1, length(title) + 1)) AS cut FROM titles)
), cut_nominees AS (
    SELECT *, left(wanted, cut - 1) || substr(wanted, cut + 1) AS rest
    FROM (SELECT wanted, unnest(range(1, length(wanted) + 1)) AS cut FROM nominees)
)
SELECT wanted AS folded_nominee, min(title) AS folded_title, count(*) AS candidates
FROM (
    SELECT wanted, title FROM cut_nominees JOIN cut_titles USING (cut, rest)
    UNION SELECT wanted, title FROM cut_nominees JOIN titles ON title = rest
    UNION SELECT wanted, title FROM nominees JOIN cut_titles ON wanted = rest
) WHERE length(wanted) >= 5 GROUP BY wanted
