WITH documents AS (
    SELECT * FROM match_details_stag WHERE match_id IS NOT NULL AND json_type(players) = 'ARRAY'
)
SELECT * FROM match_stage ANTI JOIN documents USING (match_id)
UNION ALL
SELECT TRY_CAST(regexp_extract(e ->> 'account_id', '^-?(0|[1-9][0-9]*)$') AS BIGINT),
       TRY_CAST(regexp_extract(e ->> 'hero_id', '^-?(0|[1-9][0-9]*)$') AS INTEGER),
       match_id,
       TRY_CAST(regexp_extract(e ->> 'hero_damage', '^-?(0|[1-9][0-9]*)$') AS INTEGER),
       TRY_CAST(regexp_extract(e ->> 'deaths', '^-?(0|[1-9][0-9]*)$') AS INTEGER),
       TRY_CAST(regexp_extract(e ->> 'gold_per_min', '^-?(0|[1-9][0-9]*)$') AS INTEGER),
       TRY_CAST(regexp_extract(e ->> 'xp_per_min', '^-?(0|[1-9][0-9]*)$') AS INTEGER),
       TRY_CAST(regexp_extract(e ->> 'kills', '^-?(0|[1-9][0-9]*)$') AS INTEGER),
       TRY_CAST(regexp_extract(e ->> 'assists', '^-?(0|[1-9][0-9]*)$') AS INTEGER),
       CASE e ->> 'isRadiant' WHEN 'true' THEN true WHEN 'false' THEN false END,
       TRY_CAST(regexp_extract(e ->> 'win', '^-?(0|[1-9][0-9]*)$') AS INTEGER),
       TRY_CAST(regexp_extract(e ->> 'lose', '^-?(0|[1-9][0-9]*)$') AS INTEGER),
       TRY_CAST(regexp_extract(e ->> 'last_hits', '^-?(0|[1-9][0-9]*)$') AS INTEGER),
       TRY_CAST(regexp_extract(e ->> 'denies', '^-?(0|[1-9][0-9]*)$') AS INTEGER),
       radiant_team_id,
       dire_team_id
FROM documents, unnest(json_extract(players, '$[*]')) AS elements(e)
WHERE json_type(e) = 'OBJECT'
