"""Independent DuckDB SQL reference implementations of some corpus queries, on the same tables."""

from eventlake.llm.url_filter import BLOCKING_WEIGHT, TERM_WEIGHTS

_LOWER_SQL = "translate(coalesce({}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE texts AS (
  SELECT doc_id, regexp_extract_all({_LOWER_SQL.format("text")}, '[^\x20\x09-\x0D]+') AS words
  FROM documents
), shingles AS (
  SELECT DISTINCT doc_id, unnest(
    [array_to_string(words[n : n + 4], ' ') FOR n IN range(1, greatest(len(words) - 3, 2))]
  ) AS shingle
  FROM texts WHERE len(words) > 0
), sizes AS (
  SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id)
  GROUP BY doc_id
), sized AS (
  FROM shingles JOIN sizes USING (doc_id)
), links AS (
  SELECT a.doc_id, b.doc_id AS other FROM sized AS a JOIN sized AS b USING (shingle)
  GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
  HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
), reached AS (
  SELECT doc_id, doc_id AS other FROM texts
  UNION
  SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""

URL_VERDICTS_SQL = f"""
WITH rules(decision, site, prefix) AS (
  VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
    ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), vocabulary(term, weight) AS (
  VALUES {", ".join(map(repr, TERM_WEIGHTS.items()))}
), parts AS (
  SELECT page_id, {_LOWER_SQL.format("regexp_extract(url, '://([^/?#]*)', 1)")} AS host,
    coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path,
    regexp_extract_all(lower(url_decode(url)), '\\pL+') AS words
  FROM pages
), ruled AS (
  SELECT parts.*, site || prefix AS rule, decision
  FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
  QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY len(site || prefix) DESC) = 1
)
SELECT page_id, host, path, rule,
  coalesce(decision, if(sum(weight) >= {BLOCKING_WEIGHT}, 'block', 'allow')) AS verdict,
  count(*) FILTER (weight >= {BLOCKING_WEIGHT}) AS n_strict,
  count(*) FILTER (weight < {BLOCKING_WEIGHT}) AS n_soft,
  coalesce(string_agg(term, ',' ORDER BY term), '') AS terms
FROM ruled LEFT JOIN vocabulary ON list_contains(words, term)
GROUP BY page_id, host, path, rule, decision
"""

_WORDS_SQL = rf"regexp_extract_all({_LOWER_SQL.format('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words"
_WINDOWS_SQL = """
    unnest(range(len(words) - width + 1)) AS first_word,
    unnest([array_to_string(words[n + 1 : n + width], ' ') FOR n IN range(len(words) - width + 1)])
      AS passage
"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS (
  SELECT doc_id, {_WORDS_SQL} FROM documents
), items AS (
  SELECT item_id::varchar AS item, {_WORDS_SQL}, least(len(words), 13) AS width FROM benchmark
  WHERE width > 0
), matches AS (
  SELECT doc_id, item, width, own.first_word, own.first_word - theirs.first_word AS shift,
    own.first_word - rank() OVER (PARTITION BY doc_id, item, shift ORDER BY own.first_word) AS run
  FROM (SELECT doc_id, {_WINDOWS_SQL} FROM texts, (SELECT DISTINCT width FROM items)) AS own
  JOIN (SELECT item, width, {_WINDOWS_SQL} FROM items) AS theirs USING (passage)
), hits AS (
  SELECT doc_id, len(list_distinct(flatten(list(range(first_word, first_word + width))))) AS hit,
    list_sort(list(DISTINCT item)) AS found
  FROM matches GROUP BY doc_id
), longest AS (
  SELECT doc_id, count(*) + width - 1 AS size, min(first_word) AS opening
  FROM matches GROUP BY doc_id, item, width, shift, run
  QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY size DESC, opening) = 1
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(found), 0) AS n_items,
  sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
  n_hit > 0 AND 20 * n_hit >= n_words AS contaminated,
  coalesce(size, 0) AS longest_match_words, opening AS longest_match_start
FROM texts LEFT JOIN hits USING (doc_id) LEFT JOIN longest USING (doc_id)
"""
