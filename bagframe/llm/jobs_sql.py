"""DuckDB reference queries for the text jobs, which compare words directly instead of using hashes or indexes.

The queries assume that ``doc_id`` is non-null and unique.
"""

from string import ascii_lowercase, ascii_uppercase

from bagframe.llm.jobs import URL_RULES


def _ascii_lower_sql(expr: str) -> str:
    return f"translate(coalesce({expr}, ''), '{ascii_uppercase}', '{ascii_lowercase}')"


SUBSTRING_DEDUP = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 20 AS is_whole
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
copies AS (
    SELECT *, is_whole AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS is_copy FROM windows
),
judged AS (SELECT *, bool_or(is_copy) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS goes FROM copies)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

_ALPHANUMERIC_WORDS = rf"regexp_extract_all({_ascii_lower_sql('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

DECONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
sought AS (
    SELECT coalesce(item_id::VARCHAR, '') AS item, width,
           unnest([array_to_string(words[i + 1 : i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS passage
    FROM items WHERE width > 0
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, width, string_agg(word, ' ') OVER ahead AS passage
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM sought)) AS width FROM words)
    WINDOW ahead AS (PARTITION BY doc_id, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING)
),
hits AS (SELECT doc_id, item, unnest(range(place, place + width)) AS hit FROM windows NATURAL JOIN sought),
found AS (SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item)) AS items FROM hits GROUP BY ALL)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (doc_id)
"""

URL_FILTER = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(repr, URL_RULES))}),
parsed AS (SELECT page_id, regexp_extract(url, '://([^/?#]*)([^?#]*)', ['host', 'path']) AS parts FROM pages),
urls AS (SELECT page_id, {_ascii_lower_sql("parts.host")} AS host, coalesce(parts.path, '') AS path FROM parsed)
SELECT urls.*, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC, length(rules.host) DESC) = 1
"""

LINE_DEDUP = r"""
WITH texts AS (SELECT doc_id, string_split(text, e'\n') AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS number FROM texts),
filled AS (
    SELECT doc_id, number, trim(line, e' \t\r') AS said,
           row_number() OVER (PARTITION BY doc_id ORDER BY number) AS place
    FROM lines WHERE said != ''
),
windows AS (
    SELECT doc_id, place, width, string_agg(said, e'\n') OVER ahead AS passage
    FROM (SELECT *, unnest([1, 2, 3]) AS width FROM filled)
    WINDOW ahead AS (PARTITION BY doc_id, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING)
    QUALIFY count(*) OVER ahead = width AND (width = 3 OR sum(length(said)) OVER ahead >= 50)
),
copies AS (FROM windows QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1),
removed AS (
    SELECT doc_id, number, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS run
    FROM filled
    SEMI JOIN (SELECT doc_id, unnest(range(place, place + width)) AS place FROM copies) USING (doc_id, place)
),
runs AS (SELECT doc_id, min(number) AS low, max(number) + 1 AS high, count(*) AS n FROM removed GROUP BY doc_id, run),
kept AS (FROM lines ANTI JOIN runs ON lines.doc_id = runs.doc_id AND number >= low AND number < high)
SELECT doc_id,
       (SELECT count(*) FROM filled WHERE doc_id = own.doc_id) AS n_lines,
       (SELECT coalesce(sum(n), 0)::BIGINT FROM runs WHERE doc_id = own.doc_id) AS n_lines_removed,
       (SELECT concat('[', string_agg(printf('{"start":%d,"end":%d}', low, high), ',' ORDER BY low), ']')
        FROM runs WHERE doc_id = own.doc_id) AS runs,
       coalesce((SELECT string_agg(line, e'\n' ORDER BY number) FROM kept WHERE doc_id = own.doc_id),
                if(own.text IS NULL, NULL, '')) AS text
FROM documents AS own
"""

JACCARD_JOIN = rf"""
WITH RECURSIVE
texts AS (SELECT doc_id, regexp_extract_all({_ascii_lower_sql("text")}, '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM texts),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER ahead = least(n, 5)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM sized AS one JOIN sized AS other ON one.shingle = other.shingle AND one.doc_id != other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
),
reachable AS (
    SELECT doc_id, doc_id AS origin FROM documents UNION SELECT partner, origin FROM reachable JOIN links USING (doc_id)
)
SELECT doc_id,
       (SELECT count(*) FROM shingles WHERE doc_id = own.doc_id) AS n_shingles,
       (SELECT min(origin) FROM reachable WHERE doc_id = own.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE doc_id = own.doc_id) AS n_links
FROM documents AS own
"""
