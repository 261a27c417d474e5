"""Reference DuckDB SQL for the corpus queries, run against views named after the input tables."""

import string

_LOWER = f"translate(coalesce({{}}, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_SPACED_WORDS = rf"regexp_extract_all({_LOWER.format('text')}, '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER.format('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

EXACT_DUPLICATES = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM normalised WINDOW copies AS (PARTITION BY content)
"""

SIMILAR_DOCUMENTS = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(1, greatest(len(words) - 2, sign(len(words))) + 1),
        lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2]))) AS shingles
    FROM split
),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS partner
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reach.doc_id, partner FROM reach JOIN links ON links.doc_id = reached
)
SELECT doc_id, len(shingles) AS n_shingles,
    (SELECT min(reached) FROM reach WHERE reach.doc_id = sets.doc_id) AS component_id
FROM sets
"""

BENCHMARK_OVERLAP = f"""
WITH items AS (SELECT item_id::VARCHAR AS item_id, {_ALPHANUMERIC_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 13) AS length, unnest(list_transform(
        range(1, greatest(len(words) - 12, 1) + 1),
        lambda i: array_to_string(words[i:i + 12], ' '))) AS phrase
    FROM items WHERE len(words) > 0
),
split AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
positions AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM split),
ahead AS (
    SELECT doc_id, start, list(word) OVER (
        PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM positions
),
probes AS (
    SELECT doc_id, start, length, array_to_string(words[1:length], ' ') AS phrase
    FROM ahead JOIN (SELECT DISTINCT length FROM windows) ON length <= len(words)
),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + length)) AS place
    FROM probes JOIN windows USING (phrase, length)
),
found AS (
    SELECT doc_id, count(DISTINCT place) AS places, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN found USING (doc_id)
"""

SOURCE_DIVERGENCE = rf"""
WITH docs AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        regexp_extract_all({_LOWER.format("text")}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
),
uses AS (SELECT doc_id, lang, source, unnest(terms) AS term FROM docs),
kept AS (
    SELECT lang, term, count(*) AS lang_n FROM uses GROUP BY ALL HAVING count(DISTINCT doc_id) >= 3
),
sources AS (SELECT DISTINCT lang, source FROM docs),
cells AS (
    SELECT lang, source, term, lang_n::HUGEINT AS lang_n, coalesce(n, 0)::HUGEINT AS n
    FROM sources JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM uses GROUP BY ALL)
        USING (lang, source, term)
),
rates AS (
    SELECT *, 1 + 1000000000 * (n + 1) // sum(n + 1) OVER own AS p,
        1 + 1000000000 * (lang_n + 1) // sum(lang_n + 1) OVER own AS q
    FROM cells WINDOW own AS (PARTITION BY lang, source)
),
sums AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM rates a JOIN rates b USING (lang, term) GROUP BY ALL
),
pairs AS (SELECT lang, a.source, b.source AS item FROM sources a JOIN sources b USING (lang)),
parts AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0)::BIGINT AS value
    FROM pairs LEFT JOIN sums USING (lang, source, item) WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, ((p - q) * (p - q) // q)::BIGINT
    FROM rates WHERE n > 0 AND p > q
)
SELECT *,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 200
"""

TRAINING_TRIPLES = """
WITH usable AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT a.vec_id AS anchor_id, b.vec_id, a.label = b.label AS is_alike,
        list_inner_product(a.vector, b.vector)::BIGINT AS score
    FROM usable a JOIN usable b ON a.vec_id % 100 = 0 AND a.vec_id <> b.vec_id
),
positives AS (
    SELECT anchor_id, vec_id AS positive_id, score AS positive_score FROM scores WHERE is_alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, positive_id,
    (row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id))::INT
        AS rank,
    vec_id AS negative_id, positive_score, score AS negative_score
FROM positives JOIN scores USING (anchor_id)
WHERE NOT is_alike AND 100 * score BETWEEN 30 * positive_score AND 90 * positive_score
QUALIFY rank <= 10
"""

# Per-document counts and digest of the secret spans detected by regex matching alone.
BASE_SECRET_SPANS = """
WITH kinds(place, kind, pattern, secret_group, least) AS (
    VALUES
        (1, 'assign', '([Pp][Aa][Ss][Ss][Ww](?:[Oo][Rr])?[Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]'
            || '|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])'
            || '["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 2, 6),
        (2, 'access', 'AKIA[A-Z0-9]+', 0, 20),
        (3, 'hex', '[0-9a-f]+', 0, 24)
),
split AS (
    SELECT *, regexp_extract_all(text, pattern) AS matches FROM documents, kinds
),
pieces AS (
    SELECT doc_id, place, kind, least, unnest(range(len(matches))) AS number,
        length(unnest(string_split_regex(text, pattern)) || unnest(matches)) AS stride,
        length(unnest(regexp_extract_all(text, pattern, secret_group))) AS size,
        length(unnest(matches)) AS whole
    FROM split
),
spans AS (
    SELECT doc_id, place, kind,
        sum(stride) OVER (PARTITION BY doc_id, kind ORDER BY number) AS stop, stop - whole AS start
    FROM pieces QUALIFY size >= least
)
SELECT doc_id, count(*) FILTER (kind = 'assign') AS n_assign,
    count(*) FILTER (kind = 'access') AS n_access, count(*) FILTER (kind = 'hex') AS n_hex,
    sha256(coalesce(string_agg(kind || ':' || start || ':' || stop, ',' ORDER BY start, place), ''))
        AS base_sha256
FROM documents LEFT JOIN spans USING (doc_id) GROUP BY doc_id
"""
