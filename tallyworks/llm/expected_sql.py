"""DuckDB reference SQL for three of the corpus queries, independent of the Spark implementation."""

COMMON_LINES_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), judged AS (
    SELECT *, line_key != '' AND count(DISTINCT doc_id) OVER (PARTITION BY line_key) >= 10 AS goes
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), ''))
        AS kept_sha256
FROM judged
GROUP BY doc_id
"""

REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^ \t-\r]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS word_no FROM split
), windows AS (
    SELECT *, if(count(*) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY word_no ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), repeats AS (
    SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS is_repeat FROM windows
), judged AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY word_no ROWS 34 PRECEDING) goes
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY word_no) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\n-\r]')) AS piece
    FROM documents
), split AS (
    SELECT lang, regexp_extract_all(piece, '[^ \t]+') AS words FROM pieces
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM split GROUP BY lang
), occurrences AS (
    SELECT lang, unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words
    FROM split, range(1, 6) AS sizes(size)
), counts AS (
    SELECT lang, words, count(*) AS a FROM occurrences GROUP BY ALL HAVING a >= 100
), cuts AS (
    SELECT lang, words, a, unnest(range(1, len(words))) AS k FROM counts
), scored AS (
    SELECT cuts.*, firsts.a AS l, rests.a AS r, n,
        (1000::HUGEINT * cuts.a * n // (firsts.a::HUGEINT * rests.a))::BIGINT AS score
    FROM cuts
    JOIN counts AS firsts ON firsts.lang = cuts.lang AND firsts.words = cuts.words[:k]
    JOIN counts AS rests ON rests.lang = cuts.lang AND rests.words = cuts.words[k + 1:]
    JOIN totals ON totals.lang = cuts.lang
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.words ORDER BY score, k) = 1
), enclosed AS (
    SELECT lang, words[i : j] AS words, a
    FROM counts, range(1, 5) AS starts(i), range(2, 6) AS ends(j)
    WHERE j <= len(counts.words) AND j - i + 1 < len(counts.words)
), kept AS (
    SELECT scored.*, array_to_string(scored.words, ' ') AS phrase
    FROM scored ANTI JOIN enclosed
        ON enclosed.lang = scored.lang AND enclosed.words = scored.words AND enclosed.a >= scored.a
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM kept
QUALIFY rank <= 2000
"""
