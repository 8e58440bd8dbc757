WITH plays AS (
    SELECT *, count(hero_id) OVER (PARTITION BY match_id, hero_id) AS copies
    FROM (SELECT DISTINCT * FROM match_stage)
), audited AS (
    SELECT m.match_id,
           count(*) FILTER (isradiant) AS radiant_plays,
           count(*) FILTER (NOT isradiant) AS dire_plays,
           count(p.match_id) FILTER (isradiant IS NULL) AS sideless_plays,
           count(DISTINCT hero_id) FILTER (copies > 1) AS repeated_heroes,
           count(*) FILTER (win = 1 AND isradiant <> radiant_win OR win = 0 AND isradiant = radiant_win)
               AS wrong_results
    FROM match_league_stag m LEFT JOIN plays p ON p.match_id = m.match_id
    GROUP BY ALL
)
SELECT * FROM audited
WHERE [radiant_plays, dire_plays, sideless_plays, repeated_heroes, wrong_results] <> [5, 5, 0, 0, 0]
