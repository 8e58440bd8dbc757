WITH RECURSIVE links(team_id, other) AS (
    SELECT radiant_team_id, dire_team_id FROM match_league_stag
    UNION SELECT dire_team_id, radiant_team_id FROM match_league_stag
), reached(team_id, origin) AS (
    SELECT team_id, team_id FROM links
    UNION SELECT other, origin FROM reached JOIN links USING (team_id) WHERE origin < other
), teams AS (
    SELECT team_id, min(origin) AS circuit_id FROM reached GROUP BY ALL
), played AS (
    SELECT circuit_id, count(*) AS circuit_matches
    FROM match_league_stag JOIN teams ON team_id = dire_team_id GROUP BY ALL
)
SELECT team_id, circuit_id, count(*) OVER (PARTITION BY circuit_id) AS circuit_teams, circuit_matches
FROM teams JOIN played USING (circuit_id)
