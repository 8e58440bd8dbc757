SELECT account_id, match_id,
       CASE WHEN isradiant THEN p.radiant_team_id WHEN NOT isradiant THEN p.dire_team_id END AS team_id,
       hero_id, leagueid, date_key, kills, assists
FROM (SELECT DISTINCT * FROM match_stage) p
JOIN match_league_stag USING (match_id)
LEFT JOIN date_dimension ON date = CAST(make_timestamp(start_time * 1000000) AS DATE)
