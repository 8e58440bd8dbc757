WITH accounts AS (
    SELECT account_id FROM people_stag
    UNION SELECT account_id FROM player_stag
    UNION SELECT account_id FROM match_stage WHERE account_id IS NOT NULL
), memberships AS (
    SELECT account_id, team_id, count(*) OVER (PARTITION BY account_id) AS current_teams
    FROM player_stag WHERE is_current_team_member
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY modified DESC NULLS LAST, team_id) = 1
)
SELECT account_id, people.account_id IS NOT NULL AS has_profile, personaname, people.name,
       loccountrycode, mmr_estimate, rank_tier, coalesce(current_teams, 0) AS current_teams,
       team_id, teams.name AS team_name, teams.tag AS team_tag
FROM accounts
LEFT JOIN people_stag AS people USING (account_id)
LEFT JOIN memberships USING (account_id)
LEFT JOIN league_team_stag AS teams USING (team_id)
