WITH sides AS (
    SELECT *, radiant_team_id AS team_id, true AS isradiant, radiant_win AS won FROM match_league_stag
    UNION ALL SELECT *, dire_team_id, false, NOT radiant_win FROM match_league_stag
), records AS (
    SELECT leagueid, team_id, count(*) AS matches, count(*) FILTER (won) AS wins,
           count(*) FILTER (NOT won) AS losses, avg(CAST(won AS INTEGER)) AS win_rate
    FROM sides GROUP BY ALL
)
SELECT leagueid, team_id, l.name AS league_name, t.name AS team_name, matches, r.wins, r.losses,
       win_rate, rank() OVER (PARTITION BY leagueid ORDER BY r.wins DESC, r.losses) AS place
FROM records r LEFT JOIN league_stag l USING (leagueid) LEFT JOIN league_team_stag t USING (team_id)
