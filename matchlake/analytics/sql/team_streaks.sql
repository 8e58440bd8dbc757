WITH sides AS (
    SELECT *, radiant_team_id AS team_id, true AS isradiant, radiant_win AS won FROM match_league_stag
    UNION ALL SELECT *, dire_team_id, false, NOT radiant_win FROM match_league_stag
), numbered AS (
    SELECT team_id, match_id, won,
           row_number() OVER (PARTITION BY team_id ORDER BY start_time, match_id) AS nth,
           row_number() OVER (PARTITION BY team_id, won ORDER BY start_time, match_id) AS nth_alike,
           count(*) OVER (PARTITION BY team_id) AS total
    FROM sides
    WHERE won IS NOT NULL AND start_time IS NOT NULL AND radiant_team_id <> dire_team_id
)
SELECT team_id, arg_min(match_id, nth) AS first_match_id, arg_max(match_id, nth) AS last_match_id,
       won, count(*) AS matches, max(nth) = max(total) AS is_ongoing
FROM numbered GROUP BY team_id, won, nth - nth_alike HAVING count(*) >= 3
