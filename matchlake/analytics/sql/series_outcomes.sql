WITH sides AS (
    SELECT *, radiant_team_id AS team_id, true AS isradiant, radiant_win AS won FROM match_league_stag
    UNION ALL SELECT *, dire_team_id, false, NOT radiant_win FROM match_league_stag
), teams AS (
    SELECT series_id, series_type, team_id, count(*) AS sides, count(*) FILTER (won) AS wins
    FROM sides GROUP BY ALL
), series AS (
    SELECT series_id, series_type, CASE series_type WHEN 1 THEN 3 WHEN 2 THEN 5 END AS best_of,
           CAST(sum(sides) // 2 AS BIGINT) AS matches, count(*) AS teams, max(wins) AS top_wins,
           arg_max(team_id, wins) AS leader
    FROM teams GROUP BY series_id, series_type
)
SELECT * EXCLUDE (leader),
       CASE WHEN best_of IS NULL THEN 'unknown_format'
            WHEN teams <> 2 OR matches > best_of OR top_wins > (best_of + 1) / 2 THEN 'irregular'
            WHEN top_wins = (best_of + 1) / 2 THEN 'finished'
            ELSE 'unfinished' END AS outcome,
       CASE WHEN outcome = 'finished' THEN leader END AS winner_team_id
FROM series
