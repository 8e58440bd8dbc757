WITH entries AS (
    SELECT leagueid, e.key AS word,
           TRY_CAST(regexp_extract(e.value ->> '$', '^-?(0|[1-9][0-9]*)$') AS INTEGER) AS amount
    FROM (SELECT *, row_number() OVER () AS document FROM match_details_stag),
         json_each(all_word_counts) e
    WHERE json_type(all_word_counts) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY document, e.key ORDER BY e.id DESC) = 1
), words AS (
    SELECT leagueid, word, CAST(sum(amount) AS BIGINT) AS uses, count(*) AS matches
    FROM entries WHERE amount > 0 GROUP BY leagueid, word
)
SELECT leagueid,
       CAST(row_number() OVER (PARTITION BY leagueid ORDER BY uses DESC, word) AS INTEGER) AS place,
       word, uses, matches
FROM words QUALIFY place <= 10
