WITH pairs AS (
    SELECT l.match_id, to_json(l) AS listed, to_json(d) AS detailed,
           unnest(['leagueid', 'series_id', 'series_type', 'start_time', 'duration', 'radiant_win',
                   'radiant_team_id', 'dire_team_id', 'radiant_score', 'dire_score']) AS field
    FROM match_league_stag l JOIN match_details_stag d ON d.match_id = l.match_id
)
SELECT match_id, field, listed ->> field AS league_value, detailed ->> field AS detail_value
FROM pairs
WHERE league_value IS DISTINCT FROM detail_value
