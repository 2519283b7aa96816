"""Reference SQL for queries of ``adaptation``, in DuckDB's dialect (see ``reference_sql``)."""

from __future__ import annotations

from mailsift.plans.reference_sql import _DEDUP_WORDS, _IN_HASHED, _INCOMING, _TRAINING, _bucket, _class_words, _words

INCOMING_DRIFT_BY_DAY_SQL = f"""WITH {_DEDUP_WORDS.lstrip()},{_INCOMING.lstrip(chr(10))},{_IN_HASHED.lstrip(chr(10))},
days AS (SELECT CAST(i.arrived_at AS DATE) AS day, s.subject FROM incoming i JOIN ih_subjects s USING (delivery_id)),
day_words AS (SELECT day, unnest({_words('subject')}) AS word FROM days WHERE subject IS NOT NULL),
p AS (
  SELECT range AS bucket, (1 + (SELECT count(*) FROM dedup_words WHERE {_bucket('word')} = range)) / (100 + (SELECT count(*) FROM dedup_words)) AS p
  FROM range(100)
),
totals AS (SELECT day, count(*) AS n_words, count(*) FILTER (WHERE word NOT IN (SELECT word FROM dedup_words)) AS n_unknown FROM day_words GROUP BY day),
seen AS (SELECT day, {_bucket('word')} AS bucket, count(*) AS n FROM day_words GROUP BY 1, 2),
q AS (SELECT t.day, p.p, (1 + coalesce(s.n, 0)) / (100 + t.n_words) AS q FROM totals t CROSS JOIN p LEFT JOIN seen s ON s.day = t.day AND s.bucket = p.bucket),
drifts AS (SELECT day, sum((q - p) * ln(q / p)) AS drift FROM q GROUP BY day)
SELECT d.day, CAST(count(*) AS BIGINT) AS n_messages, CAST(coalesce(any_value(t.n_words), 0) AS BIGINT) AS n_words,
       CAST(coalesce(any_value(t.n_unknown), 0) AS BIGINT) AS n_unknown, any_value(x.drift) AS drift
FROM days d LEFT JOIN totals t USING (day) LEFT JOIN drifts x USING (day) GROUP BY d.day"""

MINE_SPAM_WORD_RULES_SQL = f"""WITH {_TRAINING.lstrip()},
texts AS (SELECT DISTINCT subject, label FROM training),
w AS (SELECT DISTINCT subject, label, unnest({_class_words('subject')}) AS word FROM texts),
sets AS (
  SELECT label, word AS rule, 1 AS n_words FROM w
  UNION ALL SELECT a.label, a.word || ' ' || b.word, 2 FROM w a JOIN w b ON a.subject = b.subject AND a.label = b.label AND a.word < b.word
  UNION ALL SELECT a.label, a.word || ' ' || b.word || ' ' || c.word, 3 FROM w a JOIN w b ON a.subject = b.subject AND a.label = b.label AND a.word < b.word
    JOIN w c ON c.subject = b.subject AND c.label = b.label AND b.word < c.word
),
counts AS (SELECT rule, n_words, count(*) FILTER (WHERE label = 1) AS s, count(*) FILTER (WHERE label = 0) AS h FROM sets GROUP BY rule, n_words)
SELECT rule, CAST(n_words AS INTEGER) AS n_words, CAST(s AS BIGINT) AS n_spam, CAST(h AS BIGINT) AS n_ham, s / (s + h) AS precision
FROM counts WHERE s >= 3 AND 1000 * s >= (SELECT count(*) FROM texts WHERE label = 1) AND 10 * s >= 9 * (s + h)"""
