WITH sides AS (
    SELECT *, radiant_team_id AS team_id, true AS isradiant, radiant_win AS won FROM match_league_stag
    UNION ALL SELECT *, dire_team_id, false, NOT radiant_win FROM match_league_stag
), running AS (
    SELECT *, count(*) FILTER (won) OVER (
        PARTITION BY series_id, team_id ORDER BY start_time NULLS FIRST, match_id
    ) AS wins_so_far
    FROM sides
)
SELECT series_id, team_id, count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses,
       count(*) FILTER (won IS NULL) AS undecided,
       arg_min(match_id, wins_so_far) FILTER (
           won AND (series_type = 1 AND wins_so_far >= 2 OR series_type = 2 AND wins_so_far >= 3)
       ) AS clinched_match_id
FROM running GROUP BY ALL
