"""Naive DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

from riskloom.llm.queries import URL_RULES

WARC_ROUND_TRIP = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
     grouped AS (SELECT *, sha1(payload) AS digest, max(page_id) OVER (PARTITION BY payload) AS original FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
                  1 + (CAST('0x' || substr(digest, 1 + place // 4 * 5, 5) AS INTEGER) >> (15 - place % 4 * 5)) % 32, 1)
           FOR place IN range(32)], '') AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
FROM grouped
"""

URL_VERDICTS = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(repr, URL_RULES))}),
     urls AS (
         SELECT page_id,
                translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                          'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
                regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
         FROM pages)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, coalesce(rules.verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

NGRAM_JACCARD_COMPONENTS = r"""
WITH RECURSIVE
     split AS (
         SELECT doc_id, regexp_extract_all(
                    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                    '[^\x20\x09-\x0D]+') AS words
         FROM documents),
     shingles AS MATERIALIZED (
         SELECT DISTINCT doc_id, unnest([array_to_string(words[place:place + 4], ' ')
                                         FOR place IN range(1, greatest(len(words) - 3, 2))]) AS shingle
         FROM split WHERE len(words) > 0),
     sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY ALL),
     shared AS (
         SELECT one.doc_id AS one, other.doc_id AS other, count(*) AS n
         FROM shingles one JOIN shingles other USING (shingle) WHERE one.doc_id != other.doc_id GROUP BY ALL),
     links AS MATERIALIZED (
         SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
         WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)),
     degrees AS (SELECT one AS doc_id, count(*) AS degree FROM links GROUP BY ALL),
     reached(doc_id, target) AS (
         SELECT doc_id, doc_id FROM documents
         UNION SELECT doc_id, other FROM reached JOIN links ON one = target)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(target) AS component_id, coalesce(degree, 0) AS n_links
FROM reached LEFT JOIN sizes USING (doc_id) LEFT JOIN degrees USING (doc_id) GROUP BY ALL
"""
