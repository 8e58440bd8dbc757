WITH meetings AS (
    SELECT *, least(radiant_team_id, dire_team_id) AS team_a,
           greatest(radiant_team_id, dire_team_id) AS team_b,
           CASE WHEN radiant_win THEN radiant_team_id WHEN NOT radiant_win THEN dire_team_id END AS winner
    FROM match_league_stag WHERE radiant_team_id <> dire_team_id
)
SELECT team_a, team_b, count(*) AS matches, count(*) FILTER (winner = team_a) AS wins_a,
       count(*) FILTER (winner = team_b) AS wins_b, count(DISTINCT leagueid) AS leagues,
       last(match_id ORDER BY start_time NULLS FIRST, match_id) AS last_match_id,
       last(winner ORDER BY start_time NULLS FIRST, match_id) AS last_winner
FROM meetings GROUP BY ALL
