WITH fights AS (
    SELECT match_id, CAST(nth - 1 AS INTEGER) AS position,
           TRY_CAST(regexp_extract(e ->> 'start', '^-?(0|[1-9][0-9]*)$') AS INTEGER) AS fight_start,
           TRY_CAST(regexp_extract(e ->> 'end', '^-?(0|[1-9][0-9]*)$') AS INTEGER) AS fight_end,
           TRY_CAST(regexp_extract(e ->> 'deaths', '^-?(0|[1-9][0-9]*)$') AS INTEGER) AS deaths
    FROM match_league_stag, unnest(json_extract(teamfights, '$[*]')) WITH ORDINALITY AS elements(e, nth)
    WHERE fight_start <= fight_end
), taken AS (
    SELECT match_id,
           TRY_CAST(regexp_extract(e ->> 'time', '^-?(0|[1-9][0-9]*)$') AS INTEGER) AS seconds,
           TRY_CAST(regexp_extract(e ->> 'team', '^-?(0|[1-9][0-9]*)$') AS INTEGER) AS team
    FROM match_league_stag, unnest(json_extract(objectives, '$[*]')) AS elements(e)
)
SELECT f.*, count(seconds) AS objectives, count(*) FILTER (team = 0) AS radiant_objectives,
       count(*) FILTER (team = 1) AS dire_objectives
FROM fights f LEFT JOIN taken t
  ON t.match_id = f.match_id AND seconds BETWEEN fight_start AND CAST(fight_end AS BIGINT) + 60
GROUP BY ALL
