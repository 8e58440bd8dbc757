WITH turns AS (
    SELECT match_id, radiant_win,
           CAST(date_trunc('month', make_timestamp(start_time * 1000000)) AS DATE) AS month,
           TRY_CAST(regexp_extract(e ->> 'hero_id', '^-?(0|[1-9][0-9]*)$') AS INTEGER) AS hero_id,
           TRY_CAST(regexp_extract(e ->> 'team', '^-?(0|[1-9][0-9]*)$') AS INTEGER) AS team,
           CASE e ->> 'is_pick' WHEN 'true' THEN true WHEN 'false' THEN false END AS is_pick
    FROM match_league_stag, unnest(json_extract(picks_bans, '$[*]')) WITH ORDINALITY AS elements(e, nth)
    WHERE hero_id IS NOT NULL AND is_pick IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id, hero_id ORDER BY nth) = 1
), counted AS (
    SELECT *, count(DISTINCT match_id) OVER (PARTITION BY month) AS drafts FROM turns
)
SELECT month, hero_id, count(*) FILTER (is_pick) AS picks, count(*) FILTER (NOT is_pick) AS bans,
       count(*) / max(drafts) AS contest_rate,
       avg(CAST(radiant_win = (team = 0) AS INTEGER)) FILTER (is_pick AND team IN (0, 1))
           AS pick_win_rate
FROM counted GROUP BY month, hero_id
