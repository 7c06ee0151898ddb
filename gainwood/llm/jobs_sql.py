"""DuckDB reference queries for the fully specified parts of the corpus jobs' results."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

EXACT_COPIES = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
    sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))"""

SOURCE_SIZES = f"""
SELECT doc_id, size, sum(size) OVER (PARTITION BY source)::BIGINT AS source_size
FROM (SELECT *, len({_WORDS}) AS size FROM documents)"""

BASE_QUALITY_COUNTS = rf"""
WITH split AS (
        SELECT doc_id, coalesce(text, '') AS text, {_WORDS} AS words,
            list_filter(string_split(text, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS lines
        FROM documents),
    windows AS (
        SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS triple
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)),
    repeats AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1),
    covered AS (SELECT doc_id, count(DISTINCT place - back) AS n FROM repeats, range(3) AS steps(back) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    coalesce(len(lines) - len(list_distinct(lines)), 0) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)"""
