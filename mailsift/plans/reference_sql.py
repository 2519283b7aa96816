"""Reference SQL for the named queries, in DuckDB's dialect.

Each constant is a complete query over views named after the mail tables
(``corpus_dirs``, ``mail_files``, ``incoming_mail``,
``legacy_count_model_lines``, ``legacy_hashed_model``). They state what the
Spark plans in ``catalog`` must return and serve as an independent check: a
different engine, written without the Spark operators. Shared steps are
defined once below as CTE fragments.
"""

from __future__ import annotations

# Decode bytes as UTF-8, each byte outside a valid sequence becoming U+FFFD.
# In the hex text, a valid sequence becomes '<seq>gh' and any other byte
# 'g<byte>h'; the second form is replaced by EF BF BD, then the marks go.
_VALID_UTF8_HEX = (
    "([0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]"
    "|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]"
    "|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])|([0-9A-F]{2})"
)


def _decode(x: str) -> str:
    return (
        f"decode(unhex(replace(regexp_replace(regexp_replace(hex({x}), '{_VALID_UTF8_HEX}', '\\1g\\2h', 'g'), "
        f"'g[0-9A-F]{{2}}h', 'EFBFBD', 'g'), 'gh', '')))"
    )


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _words(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, '^ +$') THEN []::VARCHAR[] ELSE string_split(regexp_replace({x}, ' +$', ''), ' ') END)"


def _noise(x: str) -> str:
    return f"lower(translate({x}, ',#;\"''!.[]()+?:/-*', ''))"


def _marked(x: str) -> str:
    return _trim(f"replace(substr({x}, 9), '\\s+', ' ')")


def _bucket(x: str, n: int = 100) -> str:
    u = f"(CASE WHEN {x} = '' THEN 0 ELSE list_reduce(str_split({x}, ''), lambda h, c: (h * 31 + unicode(c)) % 4294967296, 0::BIGINT) END)"
    signed = f"(CASE WHEN {u} >= 2147483648 THEN {u} - 4294967296 ELSE {u} END)"
    return f"CAST((({signed} % {n}) + {n}) % {n} AS INTEGER)"


def _class_words(x: str) -> str:
    return f"list_filter(list_transform(string_split({x}, ' '), lambda w: {_trim('w')}), lambda w: w <> '')"


_ENTRIES = f"""
entries AS (
  SELECT d.path, d.mail_class, f.name, f.is_dir, f.content, f.owner, d.path || '/' || f.name AS msg_id,
         CASE d.mail_class WHEN 'spam' THEN 1 WHEN 'ham' THEN 0 END AS label,
         CASE WHEN f.is_dir THEN 'subfolder'
              WHEN starts_with(f.name, '.') OR starts_with(f.name, '_') THEN 'hidden'
              WHEN f.content IS NULL OR octet_length(f.content) = 0 THEN 'empty'
              ELSE 'message' END AS kind
  FROM mail_files f JOIN corpus_dirs d USING (dir_id)
  WHERE d.mail_class IN ('ham', 'spam')
)"""

_MESSAGES = f"""{_ENTRIES},
messages AS (
  SELECT msg_id, {_decode('content')} AS raw, CAST(label AS INTEGER) AS label, path, content
  FROM entries WHERE kind = 'message'
)"""

_LINES = f"""{_MESSAGES},
msg_lines AS (
  SELECT msg_id, label, CAST(generate_subscripts(ls, 1) - 1 AS INTEGER) AS line_no, unnest(ls) AS line
  FROM (SELECT msg_id, label, regexp_split_to_array(raw, '\\r\\n|\\r|\\n') AS ls FROM messages)
)"""

_MARKED = f"""{_LINES},
marked AS (
  SELECT msg_id, line_no, {_marked('line')} AS subject, label FROM msg_lines WHERE contains(line, 'Subject:')
)"""

_TRAINING = f"""{_MARKED},
cut AS (
  SELECT msg_id, line_no, {_trim("regexp_extract(subject, '^\\|*([^|]+)', 1)")} AS subject, label
  FROM marked WHERE regexp_matches(subject, '[^|]')
),
training AS (SELECT msg_id, line_no, {_noise('subject')} AS subject, label FROM cut)"""

_TOKENS = f"""{_TRAINING},
tokens AS (
  SELECT msg_id, line_no, CAST(generate_subscripts(ws, 1) - 1 AS INTEGER) AS pos, unnest(ws) AS token, label
  FROM (SELECT msg_id, line_no, label, {_words('subject')} AS ws FROM training)
),
terms AS (
  SELECT {_trim('token')} AS token, CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS spam_count,
         CAST(count(*) FILTER (WHERE label = 0) AS BIGINT) AS ham_count
  FROM tokens GROUP BY 1
),
vocab AS (SELECT DISTINCT token FROM tokens),
sizes AS (
  SELECT (SELECT CAST(count(*) FILTER (WHERE spam_count > 0) AS BIGINT) FROM terms) AS spam_types,
         (SELECT CAST(count(*) FILTER (WHERE ham_count > 0) AS BIGINT) FROM terms) AS ham_types,
         (SELECT CAST(count(*) AS BIGINT) FROM vocab) AS vocab_size
),
header AS (
  SELECT CASE WHEN spam_types + ham_types > 0 THEN ham_types::DOUBLE / (spam_types + ham_types) END AS p_ham,
         CASE WHEN spam_types + ham_types > 0 THEN spam_types::DOUBLE / (spam_types + ham_types) END AS p_spam,
         spam_types, ham_types, vocab_size
  FROM sizes
)"""


def _ln(x: str) -> str:
    return f"(CASE WHEN {x} > 0 THEN ln({x}) WHEN {x} = 0 THEN '-inf'::DOUBLE END)"


_TRAIN_SCORES = f"""{_TOKENS},
tok_counts AS (
  SELECT t.msg_id, t.line_no, count(*) AS k, sum(ln(1 + coalesce(m.spam_count, 0))) AS ls,
         sum(ln(1 + coalesce(m.ham_count, 0))) AS lh
  FROM tokens t LEFT JOIN terms m ON m.token = {_trim('t.token')}
  GROUP BY t.msg_id, t.line_no
),
scores AS (
  SELECT s.msg_id, s.line_no, s.label, s.subject, CAST(coalesce(c.k, 0) AS INTEGER) AS n_tokens,
         {_ln('h.p_spam')} + coalesce(c.ls, 0) - coalesce(c.k, 0) * ln(h.spam_types + h.vocab_size) AS log_spam,
         {_ln('h.p_ham')} + coalesce(c.lh, 0) - coalesce(c.k, 0) * ln(h.ham_types + h.vocab_size) AS log_ham
  FROM training s LEFT JOIN tok_counts c USING (msg_id, line_no), header h
),
scored AS (
  SELECT *, CAST(CASE WHEN log_spam > log_ham THEN 1 ELSE 0 END AS INTEGER) AS prediction FROM scores
)"""

_LEGACY_COUNT = f"""
head5 AS (
  SELECT line_no, line, row_number() OVER (ORDER BY line_no) AS hpos
  FROM (SELECT * FROM legacy_count_model_lines ORDER BY line_no LIMIT 5)
),
legacy_header AS (
  SELECT
    max(CASE WHEN hpos = 1 AND regexp_matches({_trim('line')}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST({_trim('line')} AS DOUBLE) END) AS p_ham,
    max(CASE WHEN hpos = 2 AND regexp_matches({_trim('line')}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST({_trim('line')} AS DOUBLE) END) AS p_spam,
    max(CASE WHEN hpos = 3 AND regexp_matches({_trim('line')}, '^[+-]?[0-9]+$') THEN TRY_CAST({_trim('line')} AS BIGINT) END) AS spam_types,
    max(CASE WHEN hpos = 4 AND regexp_matches({_trim('line')}, '^[+-]?[0-9]+$') THEN TRY_CAST({_trim('line')} AS BIGINT) END) AS ham_types,
    max(CASE WHEN hpos = 5 AND regexp_matches({_trim('line')}, '^[+-]?[0-9]+$') THEN TRY_CAST({_trim('line')} AS BIGINT) END) AS vocab_size
  FROM head5
),
body AS (
  SELECT line_no, line,
         regexp_matches(line, '^([^;]+);([0-9]+);([0-9]+)$')
           AND TRY_CAST(regexp_extract(line, '^([^;]+);([0-9]+);([0-9]+)$', 2) AS BIGINT) IS NOT NULL
           AND TRY_CAST(regexp_extract(line, '^([^;]+);([0-9]+);([0-9]+)$', 3) AS BIGINT) IS NOT NULL AS valid,
         regexp_extract(line, '^([^;]+);([0-9]+);([0-9]+)$', 1) AS token,
         TRY_CAST(regexp_extract(line, '^([^;]+);([0-9]+);([0-9]+)$', 2) AS BIGINT) AS spam_count,
         TRY_CAST(regexp_extract(line, '^([^;]+);([0-9]+);([0-9]+)$', 3) AS BIGINT) AS ham_count
  FROM legacy_count_model_lines WHERE line_no NOT IN (SELECT line_no FROM head5)
),
legacy_terms AS (
  SELECT token, arg_max(spam_count, line_no) AS spam_count, arg_max(ham_count, line_no) AS ham_count
  FROM body WHERE valid GROUP BY token
)"""

_INCOMING_BASE = f"""
incoming AS (
  SELECT DISTINCT ON (delivery_id) delivery_id, CAST(delivery_id AS VARCHAR) AS msg_id,
         CASE WHEN content IS NOT NULL THEN {_decode('content')} END AS raw,
         lower(trim(mailbox)) AS mailbox, arrived_at
  FROM incoming_mail ORDER BY delivery_id
)"""

_INCOMING = f"""{_INCOMING_BASE},
in_lines AS (
  SELECT delivery_id, CAST(generate_subscripts(ls, 1) - 1 AS INTEGER) AS line_no, unnest(ls) AS line
  FROM (SELECT delivery_id, regexp_split_to_array(raw, '\\r\\n|\\r|\\n') AS ls FROM incoming WHERE raw IS NOT NULL)
),
in_first AS (
  SELECT delivery_id, arg_min(line_no, line_no) AS line_no, arg_min({_marked('line')}, line_no) AS subject
  FROM in_lines WHERE contains(line, 'Subject:') GROUP BY delivery_id
),
in_subjects AS (
  SELECT i.delivery_id, i.arrived_at, i.mailbox, {_trim(_noise('f.subject'))} AS subject
  FROM incoming i LEFT JOIN in_first f USING (delivery_id)
)"""


def _count_predict(subjects: str, terms: str, header: str, key: str = "delivery_id") -> str:
    return f"""
cw AS (
  SELECT {key}, unnest({_class_words('subject')}) AS w FROM {subjects} WHERE subject IS NOT NULL
),
cw_sum AS (
  SELECT {key}, count(*) AS k, sum(ln(1 + coalesce(m.spam_count, 0))) AS ls, sum(ln(1 + coalesce(m.ham_count, 0))) AS lh
  FROM cw LEFT JOIN {terms} m ON m.token = cw.w GROUP BY {key}
),
cscore AS (
  SELECT s.*, CASE WHEN s.subject IS NOT NULL THEN CAST(coalesce(c.k, 0) AS INTEGER) END AS n_tokens,
         CASE WHEN s.subject IS NOT NULL THEN {_ln('h.p_spam')} + coalesce(c.ls, 0) - coalesce(c.k, 0) * ln(h.spam_types + h.vocab_size) END AS log_spam,
         CASE WHEN s.subject IS NOT NULL THEN {_ln('h.p_ham')} + coalesce(c.lh, 0) - coalesce(c.k, 0) * ln(h.ham_types + h.vocab_size) END AS log_ham
  FROM {subjects} s LEFT JOIN cw_sum c USING ({key}), {header} h
),
cpred AS (
  SELECT *, CAST(CASE WHEN subject IS NULL THEN NULL WHEN log_spam > log_ham THEN 1 ELSE 0 END AS INTEGER) AS prediction,
         CASE WHEN subject IS NULL THEN NULL WHEN log_spam > log_ham THEN 'spam' ELSE 'ham' END AS verdict
  FROM cscore
)"""


_HASHED_SUBJECTS = f"""{_LINES},
leading_lines AS (
  SELECT msg_id, line_no, replace(line, 'Subject: ', '') AS subject, label
  FROM msg_lines WHERE contains(lower(split_part(line, ' ', 1)), 'subject')
),
alnum AS (SELECT msg_id, line_no, regexp_replace(subject, '[^a-zA-Z0-9 ]+', '', 'g') AS subject, label FROM leading_lines),
dedup AS (SELECT subject, CAST(min(label) AS INTEGER) AS label FROM alnum GROUP BY subject)"""

_DEDUP_WORDS = f"""{_HASHED_SUBJECTS},
dedup_words AS (SELECT subject, label, unnest({_words('subject')}) AS word FROM dedup),
token_features AS (
  SELECT subject, label, {_bucket('word')} AS bucket, CAST(count(*) AS BIGINT) AS tf
  FROM dedup_words GROUP BY subject, label, 3
)"""


def _fit(rows: str, features: str, name: str) -> str:
    return f"""
{name}_labels AS (
  SELECT label, count(*) AS n_rows FROM {rows} GROUP BY label
),
{name}_freq AS (SELECT label, bucket, sum(tf) AS f FROM {features} GROUP BY label, bucket),
{name}_tot AS (SELECT label, sum(f) AS f_total FROM {name}_freq GROUP BY label),
{name} AS (
  SELECT CAST(l.label AS INTEGER) AS label, CAST(b.bucket AS INTEGER) AS bucket,
         ln((l.n_rows + 1.0) / ((SELECT sum(n_rows) FROM {name}_labels) + (SELECT count(*) FROM {name}_labels) * 1.0)) AS log_prior,
         ln((coalesce(fr.f, 0) + 1.0) / (coalesce(t.f_total, 0) + 100.0)) AS log_theta
  FROM {name}_labels l CROSS JOIN (SELECT range AS bucket FROM range(100)) b
  LEFT JOIN {name}_freq fr ON fr.label = l.label AND fr.bucket = b.bucket
  LEFT JOIN {name}_tot t ON t.label = l.label
)"""


_LEGACY_HASHED = """
legacy_hashed AS (
  SELECT CAST(labels[i] AS INTEGER) AS label, CAST(b AS INTEGER) AS bucket, pi[i] AS log_prior, theta[i][b + 1] AS log_theta
  FROM legacy_hashed_model, range(1, len(labels) + 1) t(i), range(100) u(b)
)"""


def _hashed_score(rows: str, words_expr: str, model: str, key: str) -> str:
    """Per key: log_spam and log_ham from the buckets of the words, priors when there are none."""
    return f"""
hw AS (SELECT {key}, unnest({words_expr}) AS w FROM {rows}),
hw_sum AS (
  SELECT hw.{key},
         sum(CASE WHEN m.label = 1 THEN m.log_theta END) AS s1, sum(CASE WHEN m.label = 0 THEN m.log_theta END) AS s0
  FROM hw JOIN {model} m ON m.bucket = {_bucket('hw.w')} GROUP BY hw.{key}
),
hscore AS (
  SELECT r.*, coalesce((SELECT max(log_prior) FROM {model} WHERE label = 1), '-inf'::DOUBLE) + coalesce(h.s1, 0) AS log_spam,
         coalesce((SELECT max(log_prior) FROM {model} WHERE label = 0), '-inf'::DOUBLE) + coalesce(h.s0, 0) AS log_ham
  FROM {rows} r LEFT JOIN hw_sum h USING ({key})
)"""


SCAN_LABELED_MAIL_SQL = f"WITH {_MESSAGES.lstrip()} SELECT msg_id, raw, label FROM messages"

COUNT_MESSAGES_SQL = f"WITH {_MESSAGES.lstrip()} SELECT label, CAST(count(*) AS BIGINT) AS n_messages FROM messages GROUP BY label"

SCAN_MESSAGES_SQL = f"""WITH {_INCOMING_BASE.lstrip(chr(10))}
SELECT delivery_id, msg_id, raw, CAST(NULL AS INTEGER) AS label, mailbox, arrived_at FROM incoming"""

EXTRACT_MARKED_SUBJECTS_SQL = f"WITH {_MARKED.lstrip()} SELECT msg_id, line_no, subject, label FROM marked"

CUT_SUBJECTS_SQL = f"WITH {_TRAINING.lstrip()} SELECT msg_id, line_no, subject, label FROM cut"

STRIP_NOISE_SQL = f"WITH {_TRAINING.lstrip()} SELECT msg_id, line_no, subject, label FROM training"

TOKENIZE_SUBJECTS_SQL = f"WITH {_TOKENS.lstrip()} SELECT msg_id, line_no, pos, token, label FROM tokens"

COUNT_TERMS_SQL = f"WITH {_TOKENS.lstrip()} SELECT token, spam_count, ham_count FROM terms"

BUILD_VOCABULARY_SQL = f"WITH {_TOKENS.lstrip()} SELECT token FROM vocab"

VOCABULARY_SIZES_SQL = f"WITH {_TOKENS.lstrip()} SELECT spam_types, ham_types, vocab_size FROM sizes"

CLASS_PRIORS_SQL = f"WITH {_TOKENS.lstrip()} SELECT p_ham, p_spam, spam_types, ham_types, vocab_size FROM header"

SCORE_SUBJECTS_SQL = f"""WITH {_TRAIN_SCORES.lstrip()}
SELECT msg_id, line_no, label, n_tokens, log_spam, log_ham, prediction FROM scored"""

CONFUSION_MATRIX_SQL = f"""WITH {_TRAIN_SCORES.lstrip()}
SELECT CAST(count(*) FILTER (WHERE label = 1 AND prediction = 1) AS BIGINT) AS tp,
       CAST(count(*) FILTER (WHERE label = 1 AND prediction = 0) AS BIGINT) AS fn,
       CAST(count(*) FILTER (WHERE label = 0 AND prediction = 1) AS BIGINT) AS fp,
       CAST(count(*) FILTER (WHERE label = 0 AND prediction = 0) AS BIGINT) AS tn
FROM scored"""

TRAINING_ACCURACY_SQL = f"""WITH {_TRAIN_SCORES.lstrip()}
SELECT CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE prediction = label) AS BIGINT) AS n_correct,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE prediction = label)::DOUBLE / count(*) END AS accuracy
FROM scored"""

TRAINING_ERRORS_SQL = f"""WITH {_TRAIN_SCORES.lstrip()}
SELECT msg_id, line_no, label, subject, log_spam, log_ham, prediction FROM scored WHERE prediction <> label"""

TRAINING_ACCURACY_BY_FOLDER_SQL = f"""WITH {_TRAIN_SCORES.lstrip()}
SELECT regexp_extract(msg_id, '^(.*)/[^/]*$', 1) AS path, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE prediction = label) AS BIGINT) AS n_correct,
       count(*) FILTER (WHERE prediction = label)::DOUBLE / count(*) AS accuracy
FROM scored GROUP BY 1"""

BUILD_COUNT_MODEL_SQL = f"""WITH {_TRAIN_SCORES.lstrip()}
SELECT h.p_ham, h.p_spam, h.spam_types, h.ham_types, h.vocab_size, CAST(count(*) AS BIGINT) AS n_train,
       CAST(count(*) FILTER (WHERE label = 1 AND prediction = 1) AS BIGINT) AS tp,
       CAST(count(*) FILTER (WHERE label = 1 AND prediction = 0) AS BIGINT) AS fn,
       CAST(count(*) FILTER (WHERE label = 0 AND prediction = 1) AS BIGINT) AS fp,
       CAST(count(*) FILTER (WHERE label = 0 AND prediction = 0) AS BIGINT) AS tn,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE prediction = label)::DOUBLE / count(*) END AS train_accuracy
FROM scored, header h GROUP BY ALL"""

TOP_SPAM_TERMS_SQL = f"""WITH {_TOKENS.lstrip()},
ratios AS (
  SELECT token, spam_count, ham_count,
         ln((spam_count + 1) / (SELECT (spam_types + vocab_size)::DOUBLE FROM header))
         - ln((ham_count + 1) / (SELECT (ham_types + vocab_size)::DOUBLE FROM header)) AS log_ratio
  FROM terms WHERE token <> ''
)
SELECT CAST(row_number() OVER (ORDER BY log_ratio DESC, token ASC) AS INTEGER) AS rank, token, spam_count, ham_count, log_ratio
FROM ratios ORDER BY log_ratio DESC, token ASC LIMIT 20"""

SAVE_COUNT_MODEL_TEXT_SQL = f"""WITH {_TOKENS.lstrip()},
model_lines AS (
  SELECT 0 AS sec, 0 AS pos, NULL AS token, CAST(p_ham AS FLOAT)::VARCHAR AS line FROM header
  UNION ALL SELECT 0, 1, NULL, CAST(p_spam AS FLOAT)::VARCHAR FROM header
  UNION ALL SELECT 0, 2, NULL, spam_types::VARCHAR FROM header
  UNION ALL SELECT 0, 3, NULL, ham_types::VARCHAR FROM header
  UNION ALL SELECT 0, 4, NULL, vocab_size::VARCHAR FROM header
  UNION ALL SELECT 1, 0, token, token || ';' || spam_count || ';' || ham_count FROM terms WHERE token <> ''
)
SELECT CAST(row_number() OVER (ORDER BY sec, pos, token) - 1 AS BIGINT) AS line_no, line FROM model_lines"""

DIFF_COUNT_MODELS_SQL = f"""WITH {_TOKENS.lstrip()},{_LEGACY_COUNT.lstrip(chr(10))},
built AS (SELECT * FROM terms WHERE token <> ''),
j AS (
  SELECT coalesce(b.token, l.token) AS token, b.spam_count AS built_spam, b.ham_count AS built_ham,
         l.spam_count AS legacy_spam, l.ham_count AS legacy_ham
  FROM built b FULL OUTER JOIN legacy_terms l ON b.token = l.token
)
SELECT token, CASE WHEN legacy_spam IS NULL THEN 'only_built' WHEN built_spam IS NULL THEN 'only_legacy' ELSE 'changed' END AS status,
       built_spam, built_ham, legacy_spam, legacy_ham
FROM j WHERE legacy_spam IS NULL OR built_spam IS NULL OR built_spam <> legacy_spam OR built_ham <> legacy_ham"""

LOAD_COUNT_MODEL_STATS_SQL = f"WITH {_LEGACY_COUNT.lstrip(chr(10))} SELECT p_ham, p_spam, spam_types, ham_types, vocab_size FROM legacy_header"

LOAD_COUNT_MODEL_TERMS_SQL = f"WITH {_LEGACY_COUNT.lstrip(chr(10))} SELECT token, spam_count, ham_count FROM legacy_terms"

VALIDATE_COUNT_MODEL_TEXT_SQL = f"""WITH {_LEGACY_COUNT.lstrip(chr(10))}
SELECT line_no, line, 'bad_header' AS reason FROM head5
WHERE (hpos <= 2 AND NOT coalesce(regexp_matches({_trim('line')}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') AND TRY_CAST({_trim('line')} AS DOUBLE) IS NOT NULL, false))
   OR (hpos >= 3 AND NOT coalesce(regexp_matches({_trim('line')}, '^[+-]?[0-9]+$') AND TRY_CAST({_trim('line')} AS BIGINT) IS NOT NULL, false))
UNION ALL SELECT line_no, line, 'malformed' FROM body WHERE NOT valid
UNION ALL SELECT b.line_no, b.line, 'conflict' FROM body b JOIN legacy_terms t ON b.token = t.token
WHERE b.valid AND (b.spam_count <> t.spam_count OR b.ham_count <> t.ham_count)"""

TERM_LIKELIHOODS_SQL = f"""WITH {_LEGACY_COUNT.lstrip(chr(10))}
SELECT token, (1 + spam_count)::DOUBLE / (h.spam_types + h.vocab_size) AS p_spam_term,
       (1 + ham_count)::DOUBLE / (h.ham_types + h.vocab_size) AS p_ham_term
FROM legacy_terms, legacy_header h"""

FIRST_SUBJECT_SQL = f"""WITH {_INCOMING.lstrip(chr(10))}
SELECT i.delivery_id, f.line_no, f.subject FROM incoming i LEFT JOIN in_first f USING (delivery_id)"""

LOOKUP_TERM_COUNTS_SQL = f"""WITH {_INCOMING.lstrip(chr(10))},{_LEGACY_COUNT.lstrip(chr(10))},
ws AS (SELECT delivery_id, {_class_words('subject')} AS ws FROM in_subjects WHERE subject IS NOT NULL),
w AS (SELECT delivery_id, CAST(generate_subscripts(ws, 1) - 1 AS INTEGER) AS pos, unnest(ws) AS token FROM ws)
SELECT w.delivery_id, w.pos, w.token, coalesce(t.spam_count, 0) AS spam_count, coalesce(t.ham_count, 0) AS ham_count
FROM w LEFT JOIN legacy_terms t ON t.token = w.token"""

_PREDICT_COLUMNS = "delivery_id, subject, n_tokens, log_spam, log_ham, prediction, verdict"

PREDICT_WITH_COUNTS_SQL = f"""WITH {_INCOMING.lstrip(chr(10))},{_LEGACY_COUNT.lstrip(chr(10))},{_count_predict('in_subjects', 'legacy_terms', 'legacy_header').lstrip(chr(10))}
SELECT {_PREDICT_COLUMNS} FROM cpred"""

EXPLAIN_INCOMING_VERDICTS_SQL = f"""WITH {_INCOMING.lstrip(chr(10))},{_LEGACY_COUNT.lstrip(chr(10))},{_count_predict('in_subjects', 'legacy_terms', 'legacy_header').lstrip(chr(10))},
looked_up AS ({LOOKUP_TERM_COUNTS_SQL}),
weighed AS (SELECT l.delivery_id, l.token, CAST(count(*) AS INTEGER) AS n, any_value(c.prediction) AS prediction,
       round(count(*) * (ln((1 + any_value(l.spam_count)) / any_value(h.spam_types + h.vocab_size)::DOUBLE)
                       - ln((1 + any_value(l.ham_count)) / any_value(h.ham_types + h.vocab_size)::DOUBLE)), 9) AS weight
  FROM looked_up l JOIN cpred c ON c.delivery_id = l.delivery_id CROSS JOIN legacy_header h
  WHERE c.prediction IS NOT NULL GROUP BY l.delivery_id, l.token)
SELECT delivery_id, token, n, weight,
       CAST(row_number() OVER (PARTITION BY delivery_id ORDER BY CASE WHEN prediction = 1 THEN -weight ELSE weight END, token) AS INTEGER) AS rank
FROM weighed"""

TRAIN_AND_PREDICT_COUNTS_SQL = f"""WITH {_TOKENS.lstrip()},{_INCOMING.lstrip(chr(10))},{_count_predict('in_subjects', 'terms', 'header').lstrip(chr(10))}
SELECT {_PREDICT_COLUMNS} FROM cpred"""

RESCORE_PREDICTIONS_MERGE_SQL = TRAIN_AND_PREDICT_COUNTS_SQL

WRITE_PREDICTIONS_BY_DAY_SQL = f"""WITH {_INCOMING.lstrip(chr(10))},{_LEGACY_COUNT.lstrip(chr(10))},{_count_predict('in_subjects', 'legacy_terms', 'legacy_header').lstrip(chr(10))}
SELECT delivery_id, DATE '1970-01-01' + CAST(floor(epoch_us(arrived_at) / 86400000000) AS INTEGER) AS day, prediction, verdict FROM cpred"""

SPAM_RATE_BY_DAY_SQL = f"""WITH {_INCOMING.lstrip(chr(10))},{_LEGACY_COUNT.lstrip(chr(10))},{_count_predict('in_subjects', 'legacy_terms', 'legacy_header').lstrip(chr(10))}
SELECT DATE '1970-01-01' + CAST(floor(epoch_us(arrived_at) / 86400000000) AS INTEGER) AS day,
       CAST(count(*) AS BIGINT) AS n_messages, CAST(count(*) FILTER (WHERE prediction = 1) AS BIGINT) AS n_spam,
       CAST(count(*) FILTER (WHERE prediction = 0) AS BIGINT) AS n_ham, CAST(count(*) FILTER (WHERE prediction IS NULL) AS BIGINT) AS n_unscored,
       CASE WHEN count(prediction) > 0 THEN count(*) FILTER (WHERE prediction = 1)::DOUBLE / count(prediction) END AS spam_share
FROM cpred GROUP BY 1"""

SPAM_RATE_BY_MAILBOX_SQL = f"""WITH {_INCOMING.lstrip(chr(10))},{_LEGACY_COUNT.lstrip(chr(10))},{_count_predict('in_subjects', 'legacy_terms', 'legacy_header').lstrip(chr(10))}
SELECT mailbox, CAST(count(*) AS BIGINT) AS n_messages, CAST(count(*) FILTER (WHERE prediction = 1) AS BIGINT) AS n_spam,
       CASE WHEN count(prediction) > 0 THEN count(*) FILTER (WHERE prediction = 1)::DOUBLE / count(prediction) END AS spam_share
FROM cpred GROUP BY mailbox"""

_LABELED_CLASSIFY = f"""{_LINES},
lm_first AS (
  SELECT msg_id, arg_min({_marked('line')}, line_no) AS subject FROM msg_lines WHERE contains(line, 'Subject:') GROUP BY msg_id
),
lm_subjects AS (
  SELECT m.msg_id, m.label, {_trim(_noise('f.subject'))} AS subject FROM messages m LEFT JOIN lm_first f USING (msg_id)
)"""

_SUMMARY = """
SELECT CAST(count(*) FILTER (WHERE label = 1 AND prediction = 1) AS BIGINT) AS tp,
       CAST(count(*) FILTER (WHERE label = 1 AND prediction = 0) AS BIGINT) AS fn,
       CAST(count(*) FILTER (WHERE label = 0 AND prediction = 1) AS BIGINT) AS fp,
       CAST(count(*) FILTER (WHERE label = 0 AND prediction = 0) AS BIGINT) AS tn,
       CAST(count(*) FILTER (WHERE prediction IS NULL) AS BIGINT) AS n_unscored,
       CASE WHEN count(prediction) > 0 THEN count(*) FILTER (WHERE prediction = label)::DOUBLE / count(prediction) END AS accuracy
FROM {rows}"""

EVALUATE_LEGACY_COUNT_MODEL_SQL = f"""WITH {_LABELED_CLASSIFY.lstrip()},{_LEGACY_COUNT.lstrip(chr(10))},{_count_predict('lm_subjects', 'legacy_terms', 'legacy_header', key='msg_id').lstrip(chr(10))}
{_SUMMARY.format(rows='cpred')}"""

_IN_HASHED = f"""
ih_first AS (
  SELECT delivery_id, arg_min(regexp_replace(replace(line, 'Subject: ', ''), '[^a-zA-Z0-9 ]+', '', 'g'), line_no) AS subject
  FROM in_lines WHERE contains(lower(split_part(line, ' ', 1)), 'subject') GROUP BY delivery_id
),
ih_subjects AS (SELECT i.delivery_id, f.subject FROM incoming i LEFT JOIN ih_first f USING (delivery_id))"""


def _hashed_predict(rows: str, model: str, key: str) -> str:
    return _hashed_score(rows, _words("subject"), model, key) + f""",
hpred AS (
  SELECT {key}, subject, CASE WHEN subject IS NOT NULL THEN log_spam END AS log_spam,
         CASE WHEN subject IS NOT NULL THEN log_ham END AS log_ham,
         CAST(CASE WHEN subject IS NULL THEN NULL WHEN log_spam > log_ham THEN 1 ELSE 0 END AS INTEGER) AS prediction,
         CASE WHEN subject IS NULL THEN NULL WHEN log_spam > log_ham THEN 'spam' ELSE 'ham' END AS verdict
  FROM hscore
)"""


PREDICT_WITH_HASHES_SQL = f"""WITH {_INCOMING.lstrip(chr(10))},{_IN_HASHED.lstrip(chr(10))},{_LEGACY_HASHED.lstrip(chr(10))},{_hashed_predict('ih_subjects', 'legacy_hashed', 'delivery_id').lstrip(chr(10))}
SELECT delivery_id, subject, log_spam, log_ham, prediction, verdict FROM hpred"""

_LM_HASHED = """
lh_first AS (
  SELECT msg_id, arg_min(regexp_replace(replace(line, 'Subject: ', ''), '[^a-zA-Z0-9 ]+', '', 'g'), line_no) AS subject
  FROM msg_lines WHERE contains(lower(split_part(line, ' ', 1)), 'subject') GROUP BY msg_id
),
lh_subjects AS (SELECT m.msg_id, m.label, f.subject FROM messages m LEFT JOIN lh_first f USING (msg_id))"""

EVALUATE_LEGACY_HASHED_MODEL_SQL = f"""WITH {_LINES.lstrip()},{_LM_HASHED.lstrip(chr(10))},{_LEGACY_HASHED.lstrip(chr(10))},{_hashed_predict('lh_subjects', 'legacy_hashed', 'msg_id').lstrip(chr(10))},
hl AS (SELECT h.*, s.label FROM hpred h JOIN lh_subjects s USING (msg_id))
{_SUMMARY.format(rows='hl')}"""

COMPARE_CLASSIFIER_VERDICTS_SQL = f"""WITH {_INCOMING.lstrip(chr(10))},{_IN_HASHED.lstrip(chr(10))},{_LEGACY_COUNT.lstrip(chr(10))},{_LEGACY_HASHED.lstrip(chr(10))},{_count_predict('in_subjects', 'legacy_terms', 'legacy_header').lstrip(chr(10))},{_hashed_predict('ih_subjects', 'legacy_hashed', 'delivery_id').lstrip(chr(10))}
SELECT c.prediction AS count_prediction, h.prediction AS hashed_prediction, CAST(count(*) AS BIGINT) AS n_messages
FROM cpred c JOIN hpred h USING (delivery_id) GROUP BY 1, 2"""

EXTRACT_LEADING_SUBJECTS_SQL = f"WITH {_HASHED_SUBJECTS.lstrip()} SELECT msg_id, line_no, subject, label FROM leading_lines"

KEEP_ALPHANUMERIC_SQL = f"WITH {_HASHED_SUBJECTS.lstrip()} SELECT msg_id, line_no, subject, label FROM alnum"

DEDUP_SUBJECTS_SQL = f"WITH {_HASHED_SUBJECTS.lstrip()} SELECT subject, label FROM dedup"

LABEL_CONFLICT_SUBJECTS_SQL = f"""WITH {_HASHED_SUBJECTS.lstrip()}
SELECT subject, CAST(count(*) FILTER (WHERE label = 0) AS BIGINT) AS n_ham, CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS n_spam
FROM alnum GROUP BY subject HAVING count(*) FILTER (WHERE label = 0) > 0 AND count(*) FILTER (WHERE label = 1) > 0"""

WRITE_SUBJECTS_SQL = f"""WITH {_HASHED_SUBJECTS.lstrip()}
SELECT subject, CASE label WHEN 1 THEN 'spam' ELSE 'ham' END AS class FROM dedup"""

HASH_SUBJECTS_SQL = f"""WITH {_HASHED_SUBJECTS.lstrip()}
SELECT subject, label, {_bucket('subject')} AS bucket, CAST(1 AS BIGINT) AS tf FROM dedup"""

HASH_TOKENS_SQL = f"WITH {_DEDUP_WORDS.lstrip()} SELECT subject, label, bucket, tf FROM token_features"

FIT_MULTINOMIAL_SQL = f"""WITH {_DEDUP_WORDS.lstrip()},{_fit('dedup', 'token_features', 'fitted').lstrip(chr(10))}
SELECT label, bucket, log_prior, log_theta FROM fitted"""

FIT_MULTINOMIAL_SUBJECT_UNIT_SQL = f"""WITH {_HASHED_SUBJECTS.lstrip()},
subject_features AS (SELECT subject, label, {_bucket('subject')} AS bucket, CAST(1 AS BIGINT) AS tf FROM dedup),{_fit('dedup', 'subject_features', 'fitted').lstrip(chr(10))}
SELECT label, bucket, log_prior, log_theta FROM fitted"""

SAVE_HASHED_MODEL_SQL = f"""WITH {_DEDUP_WORDS.lstrip()},{_fit('dedup', 'token_features', 'fitted').lstrip(chr(10))},
per_label AS (
  SELECT label, max(log_prior) AS pi, list(log_theta ORDER BY bucket) AS theta FROM fitted GROUP BY label
)
SELECT list(label::DOUBLE ORDER BY label) AS labels, list(pi ORDER BY label) AS pi, list(theta ORDER BY label) AS theta,
       'multinomial' AS modelType
FROM per_label"""

LOAD_HASHED_MODEL_SQL = f"WITH {_LEGACY_HASHED.lstrip(chr(10))} SELECT label, bucket, log_prior, log_theta FROM legacy_hashed"

PREDICT_MULTINOMIAL_SQL = f"""WITH {_HASHED_SUBJECTS.lstrip()},{_LEGACY_HASHED.lstrip(chr(10))},{_hashed_score('dedup', _words('subject'), 'legacy_hashed', 'subject').lstrip(chr(10))}
SELECT subject, label, log_spam, log_ham, CAST(CASE WHEN log_spam > log_ham THEN 1 ELSE 0 END AS INTEGER) AS prediction FROM hscore"""

TRAIN_AND_PREDICT_HASHED_WORDS_SQL = f"""WITH {_DEDUP_WORDS.lstrip()},{_fit('dedup', 'token_features', 'fitted').lstrip(chr(10))},{_INCOMING.lstrip(chr(10))},{_IN_HASHED.lstrip(chr(10))},{_hashed_predict('ih_subjects', 'fitted', 'delivery_id').lstrip(chr(10))}
SELECT delivery_id, subject, log_spam, log_ham, prediction, verdict FROM hpred"""

BUCKET_COLLISION_CENSUS_SQL = f"""WITH {_DEDUP_WORDS.lstrip()},
per_word AS (
  SELECT word, {_bucket('word')} AS bucket, count(*) FILTER (WHERE label = 1) AS spam_tf, count(*) FILTER (WHERE label = 0) AS ham_tf
  FROM dedup_words GROUP BY word
),
per_bucket AS (SELECT bucket, count(*) AS n_words, sum(spam_tf) AS spam_tf, sum(ham_tf) AS ham_tf FROM per_word GROUP BY bucket)
SELECT CAST(b.range AS INTEGER) AS bucket, CAST(coalesce(n_words, 0) AS BIGINT) AS n_words,
       CAST(coalesce(spam_tf, 0) AS BIGINT) AS spam_tf, CAST(coalesce(ham_tf, 0) AS BIGINT) AS ham_tf
FROM range(100) b LEFT JOIN per_bucket p ON p.bucket = b.range"""

_WEIGHT_SPLIT = f"""{_HASHED_SUBJECTS},
split AS (
  SELECT subject, label, ('0x' || substr(md5(concat_ws(':', '42', subject)), 1, 8))::BIGINT / 4294967296.0 < 0.6 AS in_train FROM dedup
)"""

SPLIT_BY_WEIGHTS_SQL = f"WITH {_WEIGHT_SPLIT.lstrip()} SELECT subject, label, in_train FROM split"

BUILD_HASHED_MODEL_SQL = f"""WITH {_WEIGHT_SPLIT.lstrip()},
train_rows AS (SELECT * FROM split WHERE in_train),
train_features AS (SELECT subject, label, {_bucket('subject')} AS bucket, CAST(1 AS BIGINT) AS tf FROM train_rows),{_fit('train_rows', 'train_features', 'fitted').lstrip(chr(10))}
SELECT subject, label, bucket, in_train, log_spam, log_ham, CAST(CASE WHEN log_spam > log_ham THEN 1 ELSE 0 END AS INTEGER) AS prediction
FROM (
  SELECT s.subject, s.label, {_bucket('s.subject')} AS bucket, s.in_train,
         coalesce((SELECT max(log_prior) FROM fitted WHERE label = 1), '-inf'::DOUBLE) + coalesce((SELECT log_theta FROM fitted f WHERE f.label = 1 AND f.bucket = {_bucket('s.subject')}), 0) AS log_spam,
         coalesce((SELECT max(log_prior) FROM fitted WHERE label = 0), '-inf'::DOUBLE) + coalesce((SELECT log_theta FROM fitted f WHERE f.label = 0 AND f.bucket = {_bucket('s.subject')}), 0) AS log_ham
  FROM split s
)"""

BUILD_HASHED_MODEL_WORD_UNIT_SQL = f"""WITH {_WEIGHT_SPLIT.lstrip()},
train_rows AS (SELECT * FROM split WHERE in_train),
train_words AS (SELECT subject, label, unnest({_words('subject')}) AS word FROM train_rows),
train_features AS (SELECT subject, label, {_bucket('word')} AS bucket, CAST(count(*) AS BIGINT) AS tf FROM train_words GROUP BY subject, label, 3),{_fit('train_rows', 'train_features', 'fitted').lstrip(chr(10))},{_hashed_score('split', _words('subject'), 'fitted', 'subject').lstrip(chr(10))}
SELECT subject, label, in_train, log_spam, log_ham, CAST(CASE WHEN log_spam > log_ham THEN 1 ELSE 0 END AS INTEGER) AS prediction FROM hscore"""

_RANKED = f"""{_TRAINING},
ranked AS (
  SELECT msg_id, line_no, label, subject,
         CAST(row_number() OVER (ORDER BY md5(concat_ws(':', '42', msg_id, CAST(line_no AS VARCHAR))), msg_id, line_no) AS BIGINT) AS rank,
         count(*) OVER () AS n
  FROM training
)"""

SHUFFLE_ROWS_SQL = f"WITH {_RANKED.lstrip()} SELECT msg_id, line_no, label, rank FROM ranked"

SPLIT_BY_PERCENT_SQL = f"WITH {_RANKED.lstrip()} SELECT msg_id, line_no, label, rank <= floor(n * 70 / 100) AS in_train FROM ranked"

HOLDOUT_EVAL_COUNTS_SQL = f"""WITH {_RANKED.lstrip()},
rows AS (SELECT msg_id, line_no, label, subject, rank <= floor(n * 70 / 100) AS in_train FROM ranked),
all_tokens AS (SELECT msg_id, line_no, label, in_train, unnest({_words('subject')}) AS token FROM rows),
hv AS (SELECT count(DISTINCT token) AS vocab_size FROM all_tokens),
hterms AS (
  SELECT {_trim('token')} AS token, count(*) FILTER (WHERE label = 1) AS spam_count, count(*) FILTER (WHERE label = 0) AS ham_count
  FROM all_tokens WHERE in_train GROUP BY 1
),
hh AS (
  SELECT count(*) FILTER (WHERE spam_count > 0) AS spam_types, count(*) FILTER (WHERE ham_count > 0) AS ham_types,
         (SELECT vocab_size FROM hv) AS vocab_size
  FROM hterms
),
hsum AS (
  SELECT t.msg_id, t.line_no, count(*) AS k, sum(ln(1 + coalesce(m.spam_count, 0))) AS ls, sum(ln(1 + coalesce(m.ham_count, 0))) AS lh
  FROM all_tokens t LEFT JOIN hterms m ON m.token = {_trim('t.token')} GROUP BY t.msg_id, t.line_no
),
hs AS (
  SELECT r.msg_id, r.line_no, r.label, r.in_train,
         {_ln('h.spam_types::DOUBLE / (h.spam_types + h.ham_types)')} + coalesce(s.ls, 0) - coalesce(s.k, 0) * ln(h.spam_types + h.vocab_size) AS log_spam,
         {_ln('h.ham_types::DOUBLE / (h.spam_types + h.ham_types)')} + coalesce(s.lh, 0) - coalesce(s.k, 0) * ln(h.ham_types + h.vocab_size) AS log_ham
  FROM rows r LEFT JOIN hsum s USING (msg_id, line_no), hh h
)
SELECT msg_id, line_no, label, in_train, log_spam, log_ham, CAST(CASE WHEN log_spam > log_ham THEN 1 ELSE 0 END AS INTEGER) AS prediction FROM hs"""

KFOLD_ACCURACY_COUNTS_SQL = f"""WITH {_RANKED.lstrip()},
rows AS (SELECT msg_id, line_no, label, subject, CAST((rank - 1) % 5 AS INTEGER) AS fold FROM ranked),
all_tokens AS (SELECT msg_id, line_no, label, fold, unnest({_words('subject')}) AS token FROM rows),
kv AS (SELECT count(DISTINCT token) AS vocab_size FROM all_tokens),
folds AS (SELECT range AS f FROM range(5)),
kterms AS (
  SELECT f.f AS fold, {_trim('t.token')} AS token,
         count(*) FILTER (WHERE t.label = 1) AS spam_count, count(*) FILTER (WHERE t.label = 0) AS ham_count
  FROM all_tokens t JOIN folds f ON t.fold <> f.f GROUP BY 1, 2
),
kh AS (
  SELECT fold, count(*) FILTER (WHERE spam_count > 0) AS spam_types, count(*) FILTER (WHERE ham_count > 0) AS ham_types
  FROM kterms GROUP BY fold
),
ksum AS (
  SELECT t.msg_id, t.line_no, count(*) AS k, sum(ln(1 + coalesce(m.spam_count, 0))) AS ls, sum(ln(1 + coalesce(m.ham_count, 0))) AS lh
  FROM all_tokens t LEFT JOIN kterms m ON m.token = {_trim('t.token')} AND m.fold = t.fold GROUP BY t.msg_id, t.line_no
),
ks AS (
  SELECT r.msg_id, r.line_no, r.fold, r.label,
         {_ln('h.spam_types::DOUBLE / (h.spam_types + h.ham_types)')} + coalesce(s.ls, 0) - coalesce(s.k, 0) * ln(h.spam_types + (SELECT vocab_size FROM kv)) AS log_spam,
         {_ln('h.ham_types::DOUBLE / (h.spam_types + h.ham_types)')} + coalesce(s.lh, 0) - coalesce(s.k, 0) * ln(h.ham_types + (SELECT vocab_size FROM kv)) AS log_ham
  FROM rows r LEFT JOIN ksum s USING (msg_id, line_no) LEFT JOIN kh h ON h.fold = r.fold
)
SELECT msg_id, line_no, fold, label, log_spam, log_ham, CAST(CASE WHEN log_spam > log_ham THEN 1 ELSE 0 END AS INTEGER) AS prediction FROM ks"""

APPROX_TOP_TERMS_SQL = f"""WITH {_TOKENS.lstrip()},
c AS (SELECT {_trim('token')} AS token, CAST(count(*) AS BIGINT) AS approx_count FROM tokens GROUP BY 1)
SELECT token, approx_count FROM c WHERE approx_count >= 0.0075 * (SELECT count(*) FROM tokens)"""

DUPLICATE_MESSAGE_REPORT_SQL = f"""WITH {_ENTRIES.lstrip()}
SELECT min(msg_id) AS msg_id, CAST(count(*) AS BIGINT) AS n_copies, CAST(count(*) FILTER (WHERE label = 0) AS BIGINT) AS n_ham,
       CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS n_spam, list(msg_id ORDER BY msg_id) AS msg_ids
FROM entries WHERE kind = 'message' GROUP BY content HAVING count(*) >= 2"""

CORPUS_LISTING_AUDIT_SQL = f"""WITH {_ENTRIES.lstrip()}
SELECT path, mail_class, CAST(count(*) AS BIGINT) AS n_entries,
       CAST(count(*) FILTER (WHERE kind = 'subfolder') AS BIGINT) AS n_subfolders,
       CAST(count(*) FILTER (WHERE kind = 'hidden') AS BIGINT) AS n_hidden,
       CAST(count(*) FILTER (WHERE kind = 'empty') AS BIGINT) AS n_empty,
       CAST(count(*) FILTER (WHERE kind = 'message') AS BIGINT) AS n_messages,
       CAST(count(*) FILTER (WHERE kind = 'message' AND TRY(decode(content)) IS NULL) AS BIGINT) AS n_invalid_utf8,
       CAST(coalesce(sum(octet_length(content)) FILTER (WHERE kind = 'message'), 0) AS BIGINT) AS bytes
FROM entries GROUP BY path, mail_class"""

QUARANTINE_UNPARSEABLE_MESSAGES_SQL = f"""WITH {_LINES.lstrip()},
flags AS (
  SELECT m.msg_id, m.label, TRY(decode(m.content)) IS NULL AS bad_utf8,
         coalesce((SELECT count(*) FROM msg_lines l WHERE l.msg_id = m.msg_id AND contains(l.line, 'Subject:')), 0) AS n_marked,
         coalesce((SELECT count(*) FROM msg_lines l WHERE l.msg_id = m.msg_id AND contains(l.line, 'Subject:')
                   AND regexp_matches({_marked('l.line')}, '[^|]')), 0) AS n_fields,
         coalesce((SELECT count(*) FROM msg_lines l WHERE l.msg_id = m.msg_id AND contains(lower(split_part(l.line, ' ', 1)), 'subject')), 0) AS n_leading
  FROM messages m
)
SELECT msg_id, label, 'invalid_utf8' AS reason FROM flags WHERE bad_utf8
UNION ALL SELECT msg_id, label, 'no_marked_subject' FROM flags WHERE n_marked = 0
UNION ALL SELECT msg_id, label, 'no_training_subject' FROM flags WHERE n_marked > 0 AND n_fields = 0
UNION ALL SELECT msg_id, label, 'no_leading_subject' FROM flags WHERE n_leading = 0"""

# The streaming jobs, once drained, hold the rows of these batch queries.
INCREMENTAL_CORPUS_INGEST_SQL = SCAN_LABELED_MAIL_SQL
MERGE_TERM_COUNTS_SQL = COUNT_TERMS_SQL
CLASSIFY_INCOMING_STREAM_SQL = PREDICT_WITH_COUNTS_SQL

WINDOWED_SPAM_COUNTS_STREAM_SQL = f"""WITH {_INCOMING.lstrip(chr(10))},{_LEGACY_COUNT.lstrip(chr(10))},{_count_predict('in_subjects', 'legacy_terms', 'legacy_header').lstrip(chr(10))},
w AS (SELECT to_timestamp(floor(epoch(arrived_at) / 3600) * 3600) AS window_start, prediction FROM cpred)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
       CAST(count(*) AS BIGINT) AS n_messages, CAST(count(*) FILTER (WHERE prediction = 1) AS BIGINT) AS n_spam,
       CAST(count(*) FILTER (WHERE prediction = 0) AS BIGINT) AS n_ham, CAST(count(*) FILTER (WHERE prediction IS NULL) AS BIGINT) AS n_unscored
FROM w GROUP BY window_start"""


KFOLD_FOLD_ACCURACY_SQL = f"""SELECT fold, CAST(count(*) AS BIGINT) AS n, count(*) FILTER (WHERE prediction = label)::DOUBLE / count(*) AS accuracy,
       avg(count(*) FILTER (WHERE prediction = label)::DOUBLE / count(*)) OVER () AS mean_accuracy
FROM ({KFOLD_ACCURACY_COUNTS_SQL}) GROUP BY fold"""

HOLDOUT_ACCURACY_COUNTS_SQL = f"""SELECT CAST(count(*) AS BIGINT) AS n_test,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE prediction = label)::DOUBLE / count(*) END AS holdout_accuracy
FROM ({HOLDOUT_EVAL_COUNTS_SQL}) WHERE NOT in_train"""

HASHED_HOLDOUT_ACCURACY_SQL = f"""SELECT 'subject' AS unit, CAST(count(*) AS BIGINT) AS n_test,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE prediction = label)::DOUBLE / count(*) END AS holdout_accuracy
FROM ({BUILD_HASHED_MODEL_SQL}) WHERE NOT in_train
UNION ALL
SELECT 'word', CAST(count(*) AS BIGINT),
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE prediction = label)::DOUBLE / count(*) END
FROM ({BUILD_HASHED_MODEL_WORD_UNIT_SQL}) WHERE NOT in_train"""

CORPUS_FILE_COUNTS_SQL = f"""WITH {_ENTRIES.lstrip()}
SELECT path, mail_class, CAST(count(*) AS BIGINT) AS n_entries, CAST(count(*) FILTER (WHERE kind = 'message') AS BIGINT) AS n_files_read
FROM entries GROUP BY path, mail_class"""

DUPLICATE_MESSAGE_MEMBERS_SQL = f"""WITH {_ENTRIES.lstrip()},
m AS (SELECT msg_id, CAST(label AS INTEGER) AS label, content FROM entries WHERE kind = 'message'),
g AS (SELECT content, min(msg_id) AS group_id, CAST(count(*) AS BIGINT) AS n_copies FROM m GROUP BY content HAVING count(*) >= 2)
SELECT g.group_id, m.msg_id, m.label, g.n_copies FROM m JOIN g USING (content)"""


CORPUS_OWNER_REPORT_SQL = f"""WITH {_ENTRIES.lstrip()}
SELECT owner, CAST(count(*) AS BIGINT) AS n_entries, CAST(count(*) FILTER (WHERE kind = 'message') AS BIGINT) AS n_messages,
       CAST(count(*) FILTER (WHERE kind = 'message' AND label = 1) AS BIGINT) AS n_spam,
       CAST(count(*) FILTER (WHERE kind = 'message' AND label = 0) AS BIGINT) AS n_ham,
       CASE WHEN count(*) FILTER (WHERE kind = 'message') > 0
            THEN count(*) FILTER (WHERE kind = 'message' AND label = 1)::DOUBLE / count(*) FILTER (WHERE kind = 'message') END AS spam_share
FROM entries GROUP BY owner"""


def reference_queries() -> dict[str, str]:
    """Query name -> reference SQL, for every query whose result is exactly determined."""
    out = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and isinstance(value, str):
            out[name[: -len("_SQL")].lower()] = value
    return out
