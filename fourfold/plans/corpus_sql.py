"""DuckDB reference queries for ``fourfold.plans.corpus``."""

# Shared CTEs covering each stage from tokenization to the weighted cells of frequent words.
CORPUS_CTES = r"""
tokens AS MATERIALIZED (
    SELECT line_id, (generate_subscripts(words, 1) - 1)::INTEGER AS pos, unnest(words) AS word
    FROM (SELECT line_id, regexp_extract_all(lower(line), '[^\t-\r\x{85}\p{Z}]+') AS words
          FROM corpus_lines)),
vocabulary AS MATERIALIZED (
    SELECT word, row_number() OVER (ORDER BY count(*) DESC, word) - 1 AS word_id, count(*) AS freq
    FROM tokens GROUP BY word),
encoded AS MATERIALIZED (SELECT line_id, pos, word_id FROM tokens JOIN vocabulary USING (word)),
pairs AS (
    SELECT own.line_id, own.pos, distance, own.word_id, earlier.word_id AS context_id,
           1 / distance AS weight
    FROM (SELECT *, unnest(range(1, 16))::INTEGER AS distance FROM encoded) AS own
    JOIN encoded AS earlier ON earlier.line_id = own.line_id AND earlier.pos = own.pos - distance),
cells AS (
    SELECT greatest(word_id, context_id) AS i, least(word_id, context_id) AS j,
           sum(360360 // distance) / 360360 AS x, count(*) AS n_pairs
    FROM pairs GROUP BY i, j),
frequent_cells AS (
    SELECT i, j, main.word AS main_word, context.word AS context_word, x,
           if(x < 100, (x / 100) ^ 0.75, 1) AS weight
    FROM cells
    JOIN vocabulary AS main ON main.word_id = i JOIN vocabulary AS context ON context.word_id = j
    WHERE main.freq > 5 AND context.freq > 5)
"""

TOKENIZE_LINES = f"WITH {CORPUS_CTES} SELECT * FROM tokens"
WORD_COUNTS = f"WITH {CORPUS_CTES} SELECT word, freq FROM vocabulary"
STREAM_WORD_COUNTS = (
    f"WITH {CORPUS_CTES} SELECT word, freq, freq > 5 AS is_kept FROM vocabulary"
)
BUILD_VOCABULARY = f"WITH {CORPUS_CTES} SELECT * FROM vocabulary"
CONTEXT_PAIRS = f"WITH {CORPUS_CTES} SELECT * FROM pairs"
COOCCURRENCE_MATRIX = f"WITH {CORPUS_CTES} SELECT * FROM cells"
TRAINING_CELLS = f"WITH {CORPUS_CTES} SELECT * FROM frequent_cells"

ENCODE_LINES = f"""
WITH {CORPUS_CTES}
SELECT line_id, coalesce(token_ids, []) AS token_ids
FROM corpus_lines
LEFT JOIN (SELECT line_id, list(word_id ORDER BY pos) AS token_ids FROM encoded GROUP BY line_id)
    USING (line_id)
"""

COOCCURRENCE_SIZE = f"""
WITH {CORPUS_CTES},
cutoffs AS (SELECT unnest([0, 1, 5, 20, 100]) AS freq_above),
rarest AS (
    SELECT x, least(main.freq, context.freq) AS freq
    FROM cells
    JOIN vocabulary AS main ON main.word_id = i JOIN vocabulary AS context ON context.word_id = j)
SELECT *
FROM (SELECT freq_above, count(freq) AS n_words, coalesce(sum(freq), 0)::BIGINT AS n_tokens
      FROM cutoffs LEFT JOIN vocabulary ON freq > freq_above GROUP BY freq_above)
JOIN (SELECT freq_above, count(x) AS n_cells, coalesce(sum(x), 0) AS total_x
      FROM cutoffs LEFT JOIN rarest ON freq > freq_above GROUP BY freq_above) USING (freq_above)
"""

TOP_CONTEXT_WORDS = f"""
WITH {CORPUS_CTES}
SELECT word, (row_number() OVER (PARTITION BY word ORDER BY x DESC, partner_id))::INTEGER AS place,
       partner, x
FROM (SELECT main_word AS word, context_word AS partner, j AS partner_id, x FROM frequent_cells
      UNION ALL SELECT context_word, main_word, i, x FROM frequent_cells)
WHERE word <> partner
QUALIFY place <= 10
"""
