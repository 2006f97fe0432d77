WITH texts AS MATERIALIZED (
    SELECT
        row_number() OVER () AS row_no,
        doc_id,
        coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed_words AS (
    SELECT *, length(word) AS chars
    FROM (SELECT row_no, unnest(range(len(words))) AS place, unnest(words) AS word FROM texts)
),
lookahead AS (
    SELECT
        row_no,
        place,
        list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM placed_words
),
windows AS (
    SELECT row_no, n, place, ahead[1:n] AS gram
    FROM (SELECT *, unnest([3, 5, 7, 10]) AS n FROM lookahead)
    WHERE len(ahead) >= n
),
covered AS (
    SELECT DISTINCT row_no, n, unnest(range(place, place + n)) AS place
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, n, gram) > 1)
),
coverage AS (
    SELECT
        row_no,
        count(*) FILTER (n = 3) AS repeat_words,
        sum(chars) FILTER (n = 3) AS chars_3,
        sum(chars) FILTER (n = 5) AS chars_5,
        sum(chars) FILTER (n = 7) AS chars_7,
        sum(chars) FILTER (n = 10) AS chars_10
    FROM covered
    JOIN placed_words USING (row_no, place)
    GROUP BY row_no
),
lines AS (
    SELECT row_no, count(*) - 1 AS repeats, length(regexp_replace(line, '[\x20\x09-\x0D]', '', 'g')) AS chars
    FROM (SELECT row_no, unnest(string_split(body, chr(10))) AS line FROM texts)
    GROUP BY row_no, line
),
repeated_lines AS (
    SELECT row_no, sum(repeats) AS dup_lines, sum(repeats * chars) AS line_chars
    FROM lines
    WHERE chars > 0
    GROUP BY row_no
),
measures AS (
    SELECT
        doc_id,
        len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        coalesce(dup_lines, 0)::BIGINT AS n_dup_lines,
        coalesce(repeat_words, 0) AS n_repeat_words,
        coalesce(line_chars / word_chars, 0) AS line_coverage,
        coalesce(chars_3 / word_chars, 0) AS coverage_3,
        coalesce(chars_5 / word_chars, 0) AS coverage_5,
        coalesce(chars_7 / word_chars, 0) AS coverage_7,
        coalesce(chars_10 / word_chars, 0) AS coverage_10,
        concat_ws(
            ',',
            CASE WHEN n_words < 50 THEN 'n_words' END,
            CASE WHEN 100 * n_repeat_words > 50 * n_words THEN 'n_repeat_words' END,
            CASE WHEN n_symbols > 0.25 * n_words THEN 'n_symbols' END,
            CASE WHEN line_coverage > 0.20 THEN 'line_coverage' END,
            CASE WHEN coverage_3 > 0.50 THEN 'coverage_3' END,
            CASE WHEN coverage_5 > 0.45 THEN 'coverage_5' END,
            CASE WHEN coverage_7 > 0.42 THEN 'coverage_7' END,
            CASE WHEN coverage_10 > 0.40 THEN 'coverage_10' END
        ) AS failed_rules
    FROM texts
    LEFT JOIN coverage USING (row_no)
    LEFT JOIN repeated_lines USING (row_no)
)
SELECT
    doc_id,
    n_words,
    word_chars,
    n_symbols,
    n_dup_lines,
    n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    failed_rules = '' AS kept,
    line_coverage,
    coverage_3,
    coverage_5,
    coverage_7,
    coverage_10,
    failed_rules
FROM measures
