WITH words AS (
    SELECT match_id, nth, lower(unnest(regexp_extract_all(e ->> 'key', '[\p{L}\p{Nd}]+'))) AS word
    FROM match_league_stag, unnest(json_extract(chat, '$[*]')) WITH ORDINALITY AS elements(e, nth)
    WHERE (e ->> 'type') = 'chat'
)
SELECT word, count(*) AS uses, count(DISTINCT (match_id, nth)) AS messages,
       count(DISTINCT match_id) AS matches
FROM words GROUP BY word
