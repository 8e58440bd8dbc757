SELECT series_id, any_value(name) AS league_name, any_value(tier) AS league_tier, series_type
FROM match_league_stag LEFT JOIN league_stag USING (leagueid)
GROUP BY series_id, leagueid, series_type
