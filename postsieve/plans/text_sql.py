"""DuckDB SQL for text cleaning and counting, used to cross-check results. Expects views named after the tables."""

CLEAN_TEXT_SQL = """
SELECT mail_id, regexp_replace(coalesce(text, ''), '[^一-龥]', '', 'g') AS cleaned, length(cleaned) AS n_chars
FROM train_mail
"""

TAG_COUNTS_SQL = """
SELECT CASE place WHEN 1 THEN 'start' WHEN 2 THEN 'B' ELSE 'M' END AS previous,
       CASE WHEN length(word) = 1 THEN 'S' WHEN place = 1 THEN 'B'
            WHEN place = length(word) THEN 'E' ELSE 'M' END AS tag,
       CASE WHEN word[place] BETWEEN '一' AND '龥' THEN word[place] END AS character,
       sum(freq)::DOUBLE AS n
FROM (SELECT word, freq, unnest(generate_series(1, length(word))) AS place FROM lexicon WHERE freq > 0)
GROUP BY ALL
"""

SPACED_TERM_COUNTS_SQL = r"""
SELECT doc_id, term, count(*) AS n
FROM (SELECT doc_id, unnest(regexp_extract_all(lower(text), '\p{L}+')) AS term FROM documents)
GROUP BY doc_id, term
"""

SPACED_TEXT_TFIDF_SQL = f"""
WITH counts AS MATERIALIZED ({SPACED_TERM_COUNTS_SQL}),
vocabulary AS (
    SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_id,
           ln((SELECT count(*) FROM documents) / count(*)) AS idf
    FROM counts
    GROUP BY term
    HAVING sum(n) >= 3
)
SELECT doc_id, term_id, term, n, n * idf AS tfidf FROM counts JOIN vocabulary USING (term)
"""
