WITH firsts AS (
    SELECT leagueid, radiant_win, e ->> 'type' AS objective_type,
           TRY_CAST(regexp_extract(e ->> 'time', '^-?(0|[1-9][0-9]*)$') AS INTEGER) AS seconds,
           TRY_CAST(regexp_extract(e ->> 'team', '^-?(0|[1-9][0-9]*)$') AS INTEGER) AS team
    FROM match_league_stag, unnest(json_extract(objectives, '$[*]')) WITH ORDINALITY AS elements(e, nth)
    WHERE radiant_win IS NOT NULL AND seconds IS NOT NULL AND objective_type IS NOT NULL
      AND team IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY match_id, objective_type ORDER BY seconds, nth) = 1
)
SELECT tier, objective_type, count(*) AS matches,
       count(*) FILTER (radiant_win = (team = 0)) AS taker_wins, taker_wins / matches AS win_rate,
       avg(seconds) AS avg_time
FROM firsts LEFT JOIN league_stag USING (leagueid) GROUP BY tier, objective_type
