"""DuckDB SQL reference queries for cross-checking parts of the reports on small datasets."""

# Computes all columns of ``queries.url_verdicts`` by evaluating every rule against every page.
URL_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
        ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), parsed AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, best.rule, coalesce(best.verdict, 'allow') AS verdict
FROM parsed p LEFT JOIN LATERAL (
    SELECT r.host || r.path AS rule, verdict
    FROM rules r
    WHERE ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
    ORDER BY length(r.host || r.path) DESC
    LIMIT 1
) best ON true
"""

# Computes the rule-based columns of ``queries.quality_verdicts``.
QUALITY_RULES_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS document, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        regexp_extract_all(body, '[^\n]*[^\x20\x09-\x0D][^\n]*') AS lines
    FROM documents
), windows AS (
    SELECT document, place, string_agg(word, ' ') OVER eight AS phrase
    FROM (SELECT document, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
    WINDOW eight AS (PARTITION BY document ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER eight = 8
), repeated AS (
    SELECT document, count(DISTINCT place + shift) AS covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY document, phrase) > 1), range(8) s(shift)
    GROUP BY document
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN repeated USING (document)
"""

# Computes the columns of ``queries.chat_round_trip`` that do not depend on the chat template.
CONVERSATION_DIGESTS_SQL = """
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS speaker, coalesce(text, '') AS said
    FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(speaker || chr(10) || said || chr(10), '' ORDER BY turn, speaker, said) AS whole,
        string_agg(if(speaker = 'assistant', said, ''), '' ORDER BY turn, speaker, said) AS loss
    FROM turns
    GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(whole) AS turns_sha256, length(loss) AS loss_chars,
    sha256(loss) AS loss_sha256
FROM joined
"""
