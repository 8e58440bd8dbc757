WITH sides AS (
    SELECT *, radiant_team_id AS team_id, true AS isradiant, radiant_win AS won FROM match_league_stag
    UNION ALL SELECT *, dire_team_id, false, NOT radiant_win FROM match_league_stag
), lineups AS (
    SELECT match_id, isradiant, array_to_string(list_sort(list(DISTINCT account_id)), ',') AS lineup
    FROM match_stage GROUP BY match_id, isradiant
    HAVING count(DISTINCT account_id) = 5 AND bool_and(coalesce(account_id <> 4294967295, false))
)
SELECT team_id, lineup, count(*) AS matches, count(*) FILTER (won) AS wins,
       count(*) FILTER (NOT won) AS losses,
       min(CAST(make_timestamp(start_time * 1000000) AS DATE)) AS first_day,
       max(CAST(make_timestamp(start_time * 1000000) AS DATE)) AS last_day
FROM sides JOIN lineups USING (match_id, isradiant) GROUP BY ALL
