WITH found(source, object, id_column_name, id_column_value) AS (
    SELECT 'statsapi', 'leagues', 'leagueid', leagueid FROM league_stag
    UNION SELECT 'statsapi', 'leagues-team', 'team_id', team_id FROM league_team_stag
    UNION SELECT 'statsapi', 'player', 'account_id', account_id FROM player_stag
    UNION SELECT 'statsapi', 'match', 'match_id', match_id FROM match_league_stag
)
SELECT source, object, id_column_name, id_column_value,
       CASE WHEN r.source IS NULL THEN true ELSE r.is_active END AS is_active,
       CASE WHEN f.source IS NULL THEN r.modified ELSE TIMESTAMP '2024-01-01' END AS modified
FROM id_registry r FULL JOIN found f USING (source, object, id_column_name, id_column_value)
