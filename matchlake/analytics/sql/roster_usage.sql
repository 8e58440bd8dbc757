WITH played AS (
    SELECT DISTINCT account_id, match_id,
           CASE WHEN isradiant THEN radiant_team_id WHEN NOT isradiant THEN dire_team_id END AS team_id
    FROM match_stage WHERE team_id IS NOT NULL AND account_id IS NOT NULL AND match_id IS NOT NULL
), pairs AS (
    SELECT team_id, account_id, count(match_id) AS matches
    FROM (SELECT * FROM played UNION ALL BY NAME SELECT team_id, account_id FROM player_stag)
    GROUP BY ALL
)
SELECT team_id, account_id,
       CASE WHEN r.team_id IS NULL THEN 'unlisted'
            WHEN is_current_team_member THEN 'current' ELSE 'former' END AS roster_status,
       matches,
       matches / (SELECT nullif(count(DISTINCT match_id), 0) FROM played WHERE team_id = p.team_id)
           AS match_share
FROM pairs p LEFT JOIN player_stag r USING (team_id, account_id)
