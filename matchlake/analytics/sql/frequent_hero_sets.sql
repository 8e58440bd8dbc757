WITH RECURSIVE entries AS (
    SELECT DISTINCT match_id, isradiant, hero_id FROM match_stage
    WHERE match_id IS NOT NULL AND isradiant IS NOT NULL AND hero_id IS NOT NULL
), subsets AS (
    SELECT match_id, isradiant, [hero_id] AS members FROM entries
    UNION ALL
    SELECT match_id, isradiant, list_append(members, hero_id)
    FROM subsets JOIN entries USING (match_id, isradiant)
    WHERE hero_id > members[-1] AND len(members) < 5
), counted AS (
    SELECT members, count(*) AS sides,
           (SELECT count(DISTINCT (match_id, isradiant)) FROM entries) AS all_sides
    FROM subsets WHERE len(members) > 1 GROUP BY members
)
SELECT array_to_string(members, ',') AS heroes, CAST(len(members) AS INTEGER) AS set_size, sides,
       sides / all_sides AS support
FROM counted WHERE sides >= 2 AND sides * 1000 >= all_sides
