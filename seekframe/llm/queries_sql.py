"""Brute-force DuckDB SQL reference implementations of selected corpus jobs."""

import string

_LOWER = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_SPACED_WORDS = rf"regexp_extract_all({_LOWER}, '[^\x20\x09-\x0D]+')"
_PLAIN_WORDS = rf"regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

NEAR_DUPLICATE_REPORT = f"""
    WITH RECURSIVE
    worded AS (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, unnest(list_transform(
            range(greatest(len(words) - 4, 1)), lambda i: array_to_string(words[i + 1 : i + 5], ' '))) AS shingle
        FROM worded WHERE len(words) > 0),
    sizes AS (SELECT doc_id, count(shingle) AS n FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    pairs AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
    links AS (
        SELECT one, other FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * common >= 85 * (a.n + b.n - common)),
    reachable(doc_id, reached) AS (
        SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, other FROM reachable JOIN links ON one = reached)
    SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
    FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n"""

CONTAMINATION_REPORT = f"""
    WITH worded AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
    items AS (SELECT item_id, {_PLAIN_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
    item_windows AS (
        SELECT item_id, unnest(list_transform(
            range(len(words) - width + 1), lambda i: words[i + 1 : i + width])) AS quoted
        FROM items WHERE width > 0),
    windows AS (
        SELECT doc_id, width, unnest(range(len(words))) AS place,
               unnest(list_transform(range(len(words)), lambda i: words[i + 1 : i + width])) AS quoted
        FROM worded, (SELECT DISTINCT width FROM items WHERE width > 0)),
    hits AS (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + len(quoted))) AS hit
        FROM windows JOIN item_windows USING (quoted))
    SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
           count(hit) > 0 AS contaminated
    FROM (SELECT doc_id, len(words) AS n_words FROM worded) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""

FILTER_ORDER_REPORT = r"""
    WITH RECURSIVE
    texts AS (SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text FROM documents),
    worded AS (SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM texts),
    verdicts AS (SELECT doc_id, bool_or(quality = 1) AS good, bool_or(toxic = 1) AS toxic FROM labels GROUP BY doc_id),
    judged AS (
        SELECT part, good, toxic, concat(
            if(len(words) < 200, 'A', ''),
            if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
            if(100 * len(regexp_extract_all(text, '[A-Z]')) > 3 * length(text), 'C', ''),
            if(regexp_matches(text, '[#$%&*|]'), 'D', ''),
            if(doc_id > min(doc_id) OVER (PARTITION BY text), 'E', '')) AS failed
        FROM worded LEFT JOIN verdicts USING (doc_id)),
    chains(filter_order) AS (
        SELECT '' UNION ALL
        SELECT filter_order || letter FROM chains, unnest(['A', 'B', 'C', 'D', 'E']) AS letters(letter)
        WHERE NOT contains(filter_order, letter)),
    steps AS (
        SELECT filter_order, step::INT AS step, filter_order[step] AS letter, filter_order[1 : step - 1] AS earlier
        FROM chains, range(1, 6) AS numbers(step) WHERE length(filter_order) = 5),
    outcomes AS (
        SELECT *, translate(failed, earlier, '') = failed AS arrives, contains(failed, letter) AS fails
        FROM judged, steps),
    counted AS (
        SELECT part, filter_order, step, letter,
               count(*) FILTER (arrives AND NOT fails) AS kept,
               count(*) FILTER (arrives AND fails) AS removed,
               count(*) FILTER (fails AND NOT arrives) AS redundant,
               count(*) FILTER (failed = letter) AS unique_fails,
               count(*) FILTER (arrives AND fails AND good) AS good_lost,
               count(*) FILTER (arrives AND fails AND toxic) AS toxic_lost
        FROM outcomes GROUP BY ALL)
    SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM counted"""
