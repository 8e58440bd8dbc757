WITH orphans(relation, missing_id) AS (
    SELECT 'match_league', leagueid FROM match_league_stag ANTI JOIN league_stag USING (leagueid)
    UNION ALL SELECT 'match_team', radiant_team_id
    FROM match_league_stag ANTI JOIN league_team_stag ON team_id = radiant_team_id
    UNION ALL SELECT 'match_team', dire_team_id
    FROM match_league_stag ANTI JOIN league_team_stag ON team_id = dire_team_id
    UNION ALL SELECT 'detail_match', match_id
    FROM match_details_stag ANTI JOIN match_league_stag USING (match_id)
    UNION ALL SELECT 'play_match', match_id
    FROM match_stage ANTI JOIN match_league_stag USING (match_id)
    UNION ALL SELECT 'play_account', account_id
    FROM match_stage ANTI JOIN people_stag USING (account_id)
    UNION ALL SELECT 'roster_team', team_id
    FROM player_stag ANTI JOIN league_team_stag USING (team_id)
    UNION ALL SELECT 'roster_account', account_id
    FROM player_stag ANTI JOIN people_stag USING (account_id)
)
SELECT relation, missing_id, count(*) AS mentions
FROM orphans WHERE missing_id IS NOT NULL GROUP BY ALL
