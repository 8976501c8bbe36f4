"""Expected-result SQL (DuckDB dialect) stating what each word-statistics report returns.

``WORDS_SQL`` states the splitting rule: split on U+0020 after dropping
trailing spaces; an empty line gives one empty word and a line of spaces none.
"""

WORDS_SQL = """
WITH lines AS (
  SELECT line_id, received_at, line,
         CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS words
  FROM console_lines),
words AS (
  SELECT line_id, received_at, CAST(p - 1 AS INTEGER) AS position, words[p] AS word,
         make_timestamp((epoch_us(received_at) // 30000000) * 30000000) AS batch_start
  FROM lines, range(1, len(words) + 1) AS t(p))
"""

TOKENIZE_LINES_SQL = """
SELECT line_id, CAST(length(line) AS INTEGER) AS line_length,
       CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
            ELSE string_split(rtrim(line, ' '), ' ') END AS words
FROM console_lines
"""

WORD_COUNTS_SQL = WORDS_SQL + """
SELECT word, count(*) AS word_count FROM words GROUP BY word
"""

LONGEST_WORD_SQL = WORDS_SQL + """
SELECT word, CAST(length(word) AS INTEGER) AS word_length FROM words
ORDER BY length(word) DESC, word LIMIT 1
"""

TOP_WORDS_SQL = WORDS_SQL + """
, c AS (SELECT word, count(*) AS word_count FROM words GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY word_count DESC, word) AS INTEGER) AS rank, word, word_count
FROM c QUALIFY rank <= 10
"""

FILTER_WORDS_SQL = WORDS_SQL + """
SELECT line_id, position, word FROM words WHERE word <> 'hello'
"""

WORD_COUNTS_PER_BATCH_SQL = WORDS_SQL + """
SELECT batch_start, word, count(*) AS word_count FROM words GROUP BY ALL
"""

LONGEST_WORD_PER_BATCH_SQL = WORDS_SQL + """
SELECT batch_start, arg_min(word, {'l': -length(word), 'w': word}) AS word,
       CAST(max(length(word)) AS INTEGER) AS word_length
FROM words GROUP BY batch_start
"""

TOP_WORDS_PER_BATCH_SQL = WORDS_SQL + """
, c AS (SELECT batch_start, word, count(*) AS word_count FROM words GROUP BY ALL)
SELECT batch_start,
       CAST(row_number() OVER (PARTITION BY batch_start ORDER BY word_count DESC, word) AS INTEGER) AS rank,
       word, word_count
FROM c QUALIFY rank <= 10
"""

TEXT_STREAM_STATS_JOB_SQL = WORDS_SQL + """
, lb AS (
  SELECT make_timestamp((epoch_us(received_at) // 30000000) * 30000000) AS batch_start,
         count(*) AS line_count, CAST(sum(length(line)) AS BIGINT) AS total_length
  FROM console_lines GROUP BY 1),
c AS (SELECT batch_start, word, count(*) AS n FROM words GROUP BY ALL),
wb AS (
  SELECT batch_start, CAST(sum(n) AS BIGINT) AS word_count, count(*) AS distinct_words,
         arg_min(word, {'l': -length(word), 'w': word}) AS longest_word,
         arg_min(word, {'n': -n, 'w': word}) AS top_word
  FROM c GROUP BY batch_start)
SELECT lb.batch_start, lb.line_count, lb.total_length, coalesce(wb.word_count, 0) AS word_count,
       coalesce(wb.distinct_words, 0) AS distinct_words, wb.longest_word, wb.top_word
FROM lb LEFT JOIN wb USING (batch_start)
"""

TEXT_LINES_SQL = """
SELECT doc_id, CAST(p - 1 AS INTEGER) AS line_no, string_split(text, chr(10))[p] AS line
FROM documents, range(1, len(string_split(text, chr(10))) + 1) AS t(p)
WHERE text IS NOT NULL
"""

DOCUMENTS_WORD_COUNTS_SQL = """
WITH lines AS (
  SELECT unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL),
w AS (
  SELECT unnest(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM lines)
SELECT word, count(*) AS word_count FROM w GROUP BY word
"""
