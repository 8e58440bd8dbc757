WITH played AS (
    SELECT match_id, radiant_team_id AS team_id, start_time, duration FROM match_league_stag
    UNION SELECT match_id, dire_team_id, start_time, duration FROM match_league_stag
), gaps AS (
    SELECT *, start_time - lag(start_time) OVER (PARTITION BY team_id ORDER BY start_time) AS gap
    FROM played WHERE start_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 10800) OVER (PARTITION BY team_id ORDER BY start_time) AS nth
    FROM gaps
)
SELECT team_id, min(start_time) AS first_start, max(start_time) AS last_start, count(*) AS matches,
       CAST(coalesce(sum(duration), 0) AS BIGINT) AS play_seconds
FROM numbered GROUP BY team_id, nth
