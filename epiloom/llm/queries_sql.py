"""Independent DuckDB SQL reference implementations of the corpus queries' deterministic columns, used in tests."""

EXACT_DUPLICATES = r"""
WITH texts AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    row_number() OVER (equal ORDER BY doc_id) = 1 AS kept, sha256(text) AS text_sha256
FROM texts WINDOW equal AS (PARTITION BY text)
"""

REPEATED_STRINGS = """
WITH texts AS (SELECT row_number() OVER () AS row, doc_id, hex(encode(coalesce(text, ''))) AS bytes FROM documents),
places AS (SELECT row, doc_id, bytes, unnest(range(length(bytes) // 2)) AS place FROM texts),
strings AS (SELECT row, doc_id, place, bytes[2 * place + 1 : 2 * place + 100] AS string FROM places),
judged AS (
    SELECT row, place, string[1:2] AS byte,
        length(string) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY string) AS repeats
    FROM strings),
covered AS (
    SELECT *, coalesce(bool_or(repeats) OVER (PARTITION BY row ORDER BY place ROWS 49 PRECEDING), false) AS gone
    FROM judged),
edges AS (SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY row ORDER BY place) AS begins FROM covered)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (gone) AS n_removed, count(*) FILTER (begins) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT gone), ''))) AS kept_sha256
FROM texts LEFT JOIN edges USING (row) GROUP BY row, doc_id
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT row_number() OVER () AS row, doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_WORDS} AS words FROM benchmark),
phrases AS (
    SELECT item, least(len(words), 13) AS size, array_to_string(words[first : first + 12], ' ') AS phrase
    FROM items, unnest(range(1, greatest(len(words) - 12, 1) + 1)) AS places(first) WHERE len(words) > 0),
runs AS (
    SELECT row, size, unnest(range(1, len(words) - size + 2)) AS first,
        unnest([array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT size FROM phrases)),
hits AS (SELECT row, item, unnest(range(first, first + size)) AS word FROM runs JOIN phrases USING (size, phrase))
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (row) GROUP BY row, doc_id
"""
