WITH qualifying AS (
    SELECT series_id FROM match_league_stag GROUP BY series_id, series_type HAVING count(*) > 1
), counted AS (
    SELECT m.* FROM match_league_stag m JOIN qualifying USING (series_id)
), results AS (
    SELECT series_id, unnest([radiant_team_id, dire_team_id]) AS team_id,
           unnest([radiant_win, NOT radiant_win]) AS won
    FROM counted
), tallies AS (
    SELECT series_id, team_id,
           CASE WHEN count(won) > 0 THEN count(*) FILTER (won) END AS win_count,
           CASE WHEN count(won) > 0 THEN count(*) FILTER (NOT won) END AS lost_count
    FROM results GROUP BY ALL
), days AS (
    SELECT DISTINCT series_id, CAST(make_timestamp(start_time * 1000000) AS DATE) AS date FROM counted
)
SELECT series_id, team_id, date_key, 0 AS draw_count, win_count, lost_count
FROM tallies JOIN days USING (series_id) LEFT JOIN date_dimension USING (date)
