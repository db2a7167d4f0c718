"""Brute-force DuckDB SQL implementations of ``queries``, used as exact references in tests."""

import string

_LOWERED = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_SPACED_WORD = r"'[^\x20\x09-\x0D]+'"
_PLAIN_WORD = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"


def _ngrams_sql(width: str, count: str) -> str:
    """Build SQL for the first ``count`` n-grams of size ``width`` in ``words``, with offsets."""
    return f"""
        unnest(range({count})) AS start,
        unnest([array_to_string(words[i + 1:i + {width}], ' ') FOR i IN range({count})]) AS run
    """


BENCHMARK_OVERLAP = f"""
    WITH docs AS (
        SELECT doc_id, regexp_extract_all({_LOWERED}, {_PLAIN_WORD}) AS words FROM documents),
    windows AS (
        SELECT item_id, least(len(words), 13) AS width, {_ngrams_sql("width", "len(words) - width + 1")}
        FROM (SELECT item_id, regexp_extract_all({_LOWERED}, {_PLAIN_WORD}) AS words FROM benchmark)
        WHERE len(words) > 0),
    hits AS (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(d.start, d.start + width)) AS word
        FROM (SELECT doc_id, width, {_ngrams_sql("width", "len(words) - width + 1")}
              FROM docs, (SELECT DISTINCT width FROM windows)) d
        JOIN windows USING (width, run))
    SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
           n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
    GROUP BY doc_id, n_words
"""

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE shingles AS (
        SELECT DISTINCT doc_id, run
        FROM (SELECT doc_id, {_ngrams_sql("5", "greatest(len(words) - 4, 1)")}
              FROM (SELECT doc_id, regexp_extract_all({_LOWERED}, {_SPACED_WORD}) AS words
                    FROM documents)
              WHERE len(words) > 0)),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS (
        SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (run)
        GROUP BY one, other, a.size, b.size
        HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
    walks AS (
        SELECT doc_id, doc_id AS reached FROM documents
        UNION SELECT doc_id, other FROM walks JOIN links ON one = reached)
    SELECT doc_id, coalesce(size, 0) AS n_shingles, min(reached) AS component_id,
           doc_id = component_id AS kept
    FROM walks LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
    GROUP BY doc_id, size
"""

REPEATED_WORDS = f"""
    WITH docs AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_SPACED_WORD}) AS words
        FROM documents),
    removed AS (
        SELECT DISTINCT doc_id, unnest(range(start, start + 20)) AS place, true AS cut
        FROM (FROM (SELECT doc_id, {_ngrams_sql("20", "len(words) - 19")} FROM docs)
              QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, start) > 1)),
    placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs)
    SELECT doc_id, count(word) AS n_words, count(cut) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (cut IS NULL), ''))
               AS kept_sha256
    FROM (SELECT doc_id FROM docs)
    LEFT JOIN placed USING (doc_id) LEFT JOIN removed USING (doc_id, place)
    GROUP BY doc_id
"""

URL_VERDICTS = f"""
    WITH rules (verdict, domain, start) AS (VALUES
        ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
        ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
    located AS (
        SELECT page_id, {_LOWERED} AS host, regexp_extract(rest[len(text) + 1:], '^[^?#]*') AS path
        FROM (SELECT page_id, if(contains(url, '://'), url[strpos(url, '://') + 3:], '') AS rest,
                     regexp_extract(rest, '^[^/?#]*') AS text
              FROM pages))
    SELECT DISTINCT ON (page_id) page_id, host, path, domain || start AS rule,
           coalesce(verdict, 'allow') AS verdict
    FROM located LEFT JOIN rules ON suffix('.' || host, '.' || domain) AND prefix(path, start)
    ORDER BY len(rule) DESC
"""

# DuckDB has no built-in CRC-32, so compute it by bitwise polynomial division of the word's bytes.
_CRC32 = """xor(4294967295, list_reduce(
    flatten([[('0x' || byte)::BIGINT >> n & 1 FOR n IN range(8)]
             FOR byte IN regexp_extract_all(hex(word), '..')]),
    lambda crc, one: xor(crc >> 1, (xor(crc, one) & 1) * 3988292384), 4294967295))
"""

IMPORTANCE_DRAW = f"""
    WITH words AS (
        SELECT doc_id, unnest(regexp_extract_all({_LOWERED}, {_PLAIN_WORD})) AS word
        FROM (SELECT doc_id, text FROM documents UNION ALL SELECT NULL, text FROM benchmark)),
    features AS (
        FROM words JOIN (SELECT word, {_CRC32} % 10000 AS bucket
                         FROM (SELECT DISTINCT word FROM words)) USING (word)),
    gains AS (
        SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000)
                                       / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
        FROM (SELECT bucket, count(doc_id)::DOUBLE AS s, count(*) - s AS t
              FROM features GROUP BY bucket)),
    scored AS (
        SELECT doc_id, count(gain) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight,
               weight + floor(-1000 * ln(-ln(
                   (('0x' || sha256('2024:' || doc_id)[:8])::BIGINT + 0.5::DOUBLE) / 4294967296
               )))::BIGINT AS score
        FROM documents LEFT JOIN features USING (doc_id) LEFT JOIN gains USING (bucket)
        GROUP BY doc_id)
    FROM scored LEFT JOIN (
        SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank
        FROM scored WHERE n_features >= 20 QUALIFY 10 * rank <= count(*) OVER ()) USING (doc_id)
"""
