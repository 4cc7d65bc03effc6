WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), each_word AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM parts
), windows AS (
    SELECT doc_id, start
    FROM (
        SELECT doc_id, start, list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS passage
        FROM each_word
    )
    WHERE len(passage) = 8
    QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS covered
    FROM windows, unnest(range(start, start + 8)) AS places(place)
    GROUP BY doc_id
), stop_words AS (
    SELECT unnest([word, upper(word), upper(word[1]) || word[2:]]) AS word
    FROM unnest(string_split(
        'the be to of and a in that have it is was for on with as at by this from are '
        || 'der die das und in zu den von mit sich des auf für ist im dem nicht ein eine als '
        || 'le la les de des du et un une en que qui est dans pour au avec pas sur par '
        || 'el la los las de del y en que un una por con no para es se su lo al', ' ')) AS listed(word)
), stops AS (
    SELECT doc_id, count(*) AS found
    FROM each_word
    WHERE word IN (SELECT word FROM stop_words)
    GROUP BY doc_id
), counts AS (
    SELECT doc_id, lines, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered, 0) AS n_repeat_words, coalesce(found, 0) AS n_stop_words,
        len(list_filter(lines, lambda l: regexp_matches(l, '^[\x20\x09-\x0D]*[-*•‣◦]'))) AS n_bullets,
        len(list_filter(lines, lambda l: regexp_matches(l, '(\.\.\.|…)[\x20\x09-\x0D]*$'))) AS n_ellipses
    FROM parts LEFT JOIN repeats USING (doc_id) LEFT JOIN stops USING (doc_id)
), judged AS (
    SELECT *, concat_ws(',',
        if(n_words < 20, 'n_words', NULL),
        if(word_chars / greatest(n_words, 1) NOT BETWEEN 3 AND 12, 'mean_word_length', NULL),
        if(10 * n_symbols > n_words, 'symbol_ratio', NULL),
        if(50 * n_stop_words < greatest(n_words, 1), 'stop_word_ratio', NULL),
        if(10 * n_repeat_words > 3 * n_words, 'repeat_word_ratio', NULL),
        if(10 * n_dup_lines > 3 * len(lines), 'dup_line_ratio', NULL),
        if(10 * n_bullets > 9 * len(lines), 'bullet_line_ratio', NULL),
        if(10 * n_ellipses > 3 * len(lines), 'ellipsis_line_ratio', NULL)) AS failed_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    failed_rules = '' AS kept, failed_rules
FROM judged
