"""Reference implementations of some of the reports in DuckDB SQL. Suitable for small tables only."""

_WORDS_SQL = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_ASCII_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
# Must follow a `links` CTE that contains every edge in both directions.
_CONNECTED_COMPONENTS_SQL = """
reach(one, other) AS (
    SELECT one, other FROM links
    UNION
    SELECT reach.one, links.other FROM reach JOIN links ON links.one = reach.other
),
components AS (SELECT one, min(other) AS component_id FROM reach GROUP BY one),
degrees AS (SELECT one, count(*) AS n_links FROM links GROUP BY one),
linked AS (FROM components JOIN degrees USING (one))
"""

REPEATED_PASSAGES_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL.format(text="text")} AS words FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 20 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
judged AS (
    SELECT *, passage IS NOT NULL AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS is_repeat
    FROM windows
),
covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS is_removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATE_LINKS_SQL = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WORDS_SQL.format(text=_LOWER_ASCII_SQL)} AS words FROM documents),
places AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n_words - 4, 1)
),
sizes AS (SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))
),
{_CONNECTED_COMPONENTS_SQL}
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, coalesce(component_id, doc_id) AS component_id,
       coalesce(n_links, 0) AS n_links
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN linked ON one = doc_id
"""

NEAR_DUPLICATE_DOCUMENTS_SQL = (
    f"SELECT * EXCLUDE (n_links) FROM ({NEAR_DUPLICATE_LINKS_SQL})"
)

NEAR_DUPLICATE_EMBEDDINGS_SQL = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
),
links AS MATERIALIZED (
    SELECT a.vec_id AS one, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector) AND a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.93
),
{_CONNECTED_COMPONENTS_SQL}
SELECT vec_id, coalesce(n_links, 0) AS n_links, coalesce(linked.component_id, vec_id) AS component_id,
       coalesce(linked.component_id, vec_id) = vec_id AS kept
FROM embeddings LEFT JOIN linked ON one = vec_id
"""

NUMBERED_TURNS_SQL = """
SELECT conv_id, role, text, row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS FIRST, role, text) AS depth
FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations)
WHERE conv_id IS NOT NULL
"""

# Expects a `turns` table with the schema of NUMBERED_TURNS_SQL.
TURN_TRIE_SQL = f"""
WITH prefixes AS (
    SELECT conv_id, depth, len({_WORDS_SQL.format(text="text")}) AS words,
           list([role, text]) OVER (PARTITION BY conv_id ORDER BY depth) AS path
    FROM turns
    UNION ALL
    SELECT DISTINCT conv_id, 0, 0, [] FROM conversations WHERE conv_id IS NOT NULL
),
members AS MATERIALIZED (
    SELECT conv_id AS member, min(conv_id) OVER (PARTITION BY path) AS conv_id, depth, words,
           depth = max(depth) OVER (PARTITION BY prefixes.conv_id) AS is_end
    FROM prefixes
),
nodes AS MATERIALIZED (
    SELECT conv_id, depth, count(*) AS n_convs, (count(*) - 1) * max(words) AS saved, bool_and(is_end) AS is_leaf,
           sha256(coalesce(string_agg(member, ',' ORDER BY member) FILTER (is_end), '')) AS ends_sha256
    FROM members
    GROUP BY conv_id, depth
),
subtrees AS (
    SELECT top.conv_id, top.depth, count(*) FILTER (nodes.depth = top.depth + 1) AS n_children,
           count(*) FILTER (is_leaf) AS n_leaves, sum(saved)::BIGINT AS saved_tokens
    FROM nodes JOIN members top ON top.member = nodes.conv_id AND top.depth <= nodes.depth
    GROUP BY top.conv_id, top.depth
)
SELECT nodes.conv_id, nodes.depth, parent.conv_id AS parent_conv_id, n_convs, n_children, n_leaves, saved_tokens,
       ends_sha256
FROM nodes JOIN subtrees USING (conv_id, depth)
LEFT JOIN members parent ON parent.member = nodes.conv_id AND parent.depth = nodes.depth - 1
"""

CONVERSATION_TRIE_SQL = f"WITH turns AS ({NUMBERED_TURNS_SQL}) FROM ({TURN_TRIE_SQL})"

_TERMS_SQL = rf"unnest(regexp_extract_all({_LOWER_ASCII_SQL}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"
BENCHMARK_MATCHES_SQL = f"""
WITH uses AS MATERIALIZED (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERMS_SQL} AS term FROM documents) GROUP BY doc_id, term
),
corpus AS (SELECT count(DISTINCT doc_id) AS n_docs, sum(tf)::BIGINT AS n_terms FROM uses),
weights AS (
    SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM uses, corpus
    GROUP BY term, n_docs
),
lengths AS (
    SELECT doc_id, 25 + (75 * sum(tf) * n_docs) // n_terms AS m FROM uses, corpus GROUP BY doc_id, n_docs, n_terms
),
scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM (SELECT item_id, {_TERMS_SQL} AS term FROM benchmark)
    JOIN uses USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id)
    GROUP BY item_id, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
"""
