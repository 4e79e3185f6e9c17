"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each constant computes, from the raw tables registered under their own
names, what the job of the same name returns; the test suite runs both and
compares. The SQL is written independently of the Spark code: scoring uses
the literal form (every token occurrence against every candidate class,
with a left lookup of the counts), not the sparse rewrite the jobs use.

Bodies are decoded to UTF-8 with the standard replacement of ill-formed
sequences (each maximal subpart becomes one U+FFFD); as DuckDB's own decoder
replaces differently, the SQL rewrites ill-formed bytes itself on the hex
form of the body before decoding.
"""

from __future__ import annotations

# One byte in the spaced hex form "XX ".
_C = "[89AB][0-9A-F] "
_X = "[0-9A-F] "
_VALID = (
    f"[0-7][0-9A-F] |(?:C[2-9A-F]|D[0-9A-F]) {_C}|E0 [AB]{_X}{_C}|(?:E[1-9A-C]|E[EF]) {_C}{_C}"
    f"|ED [89]{_X}{_C}|F0 [9AB]{_X}{_C}{_C}|F[1-3] {_C}{_C}{_C}|F4 8{_X}{_C}{_C}"
)
_TRUNCATED = (
    f"F0 [9AB]{_X}{_C}|F[1-3] {_C}{_C}|F4 8{_X}{_C}"
    f"|F0 [9AB]{_X}|F[1-3] {_C}|F4 8{_X}|E0 [AB]{_X}|(?:E[1-9A-C]|E[EF]) {_C}|ED [89]{_X}"
)


def _decoded(body: str) -> str:
    spaced = f"regexp_replace(hex({body}), '(..)', '\\1 ', 'g')"
    marked = f"regexp_replace({spaced}, '({_VALID})|({_TRUNCATED})|([0-9A-F]{{2}} )', '<\\1>[\\2]{{\\3}}', 'g')"
    fixed = f"regexp_replace({marked}, '\\[[^\\]]+\\]|\\{{[^}}]+\\}}', 'EFBFBD', 'g')"
    clean = f"regexp_replace({fixed}, '[<>\\[\\]{{}} ]', '', 'g')"
    raw = f"coalesce(try(decode({body})), decode(unhex({clean})))"
    return f"(CASE WHEN starts_with({raw}, chr(65279)) THEN substr({raw}, 2) ELSE {raw} END)"


TOKENS = "regexp_extract_all(text, '[^ \\t\\n\\r\\f\\x0B]+')"


def _documents(table: str, name: str, extra: str = "") -> str:
    return f"""{name} AS (
  SELECT path AS doc_id, file_id, string_split(path, '/')[-2] AS label,
         string_split(path, '/')[-1] AS doc_name, {_decoded('body')} AS text{extra}
  FROM (SELECT DISTINCT ON (file_id) * FROM {table} ORDER BY file_id)
  WHERE body IS NOT NULL
    AND NOT (starts_with(string_split(path, '/')[-1], '_') OR starts_with(string_split(path, '/')[-1], '.'))
)"""


TRAIN_DOCS = _documents("train_files", "train_docs", ", listed_at")
TEST_DOCS = _documents("test_files", "test_docs")

_TRAIN_MODEL = f"""{TRAIN_DOCS},
doc_counts AS (SELECT label, count(*) AS n_docs FROM train_docs GROUP BY label),
train_tokens AS (SELECT label, unnest({TOKENS}) AS token FROM train_docs),
token_counts AS (SELECT label, token, count(*) AS n FROM train_tokens GROUP BY label, token)"""

_MODEL_TERMS = """denominators AS (
  SELECT label, CAST(sum(n) AS BIGINT) AS n_tokens, count(*) AS vocab_size,
         CAST(sum(n) AS BIGINT) + count(*) AS denominator
  FROM token_counts GROUP BY label),
candidates AS (
  SELECT d.label AS candidate, ln(c.n_docs / (SELECT sum(n_docs) FROM doc_counts)) AS log_prior,
         d.denominator
  FROM denominators d JOIN doc_counts c USING (label))"""


def _scores(docs: str, key_cols: str = "doc_id, label") -> str:
    """Literal scoring: every occurrence against every candidate."""
    return f"""doc_tokens AS (SELECT {key_cols}, unnest({TOKENS}) AS token FROM {docs}),
token_terms AS (
  SELECT t.doc_id, c.candidate, sum(ln((coalesce(k.n, 0) + 1) / c.denominator)) AS s
  FROM doc_tokens t CROSS JOIN candidates c
  LEFT JOIN token_counts k ON k.label = c.candidate AND k.token = t.token
  GROUP BY t.doc_id, c.candidate),
scores AS (
  SELECT {', '.join('d.' + c.strip() for c in key_cols.split(','))}, c.candidate,
         c.log_prior + coalesce(s.s, 0) AS log_score
  FROM {docs} d CROSS JOIN candidates c
  LEFT JOIN token_terms s ON s.doc_id = d.doc_id AND s.candidate = c.candidate),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY log_score DESC, candidate) AS rank FROM scores),
predictions AS (
  SELECT {key_cols}, candidate AS predicted, log_score FROM ranked WHERE rank = 1)"""


def _report(pred: str, by: str = "", label: str = "label") -> str:
    """Per-class, macro and micro rows; ``by`` is a grouping column list."""
    g = f"{by}, " if by else ""
    return f"""sides AS (
  SELECT {g}{label} AS lab, CASE WHEN {label} = predicted THEN 1 ELSE 0 END AS tp, 0 AS fp,
         CASE WHEN {label} = predicted THEN 0 ELSE 1 END AS fn
  FROM {pred} WHERE {label} IS NOT NULL
  UNION ALL
  SELECT {g}predicted, 0, CASE WHEN {label} = predicted THEN 0 ELSE 1 END, 0
  FROM {pred} WHERE {label} IS NOT NULL AND predicted IS NOT NULL),
counts AS (SELECT {g}lab AS label, sum(tp) AS tp, sum(fp) AS fp, sum(fn) AS fn FROM sides GROUP BY {g}lab),
metrics AS (
  SELECT *, CASE WHEN isnan(precision + recall) OR precision + recall = 0 THEN 'NaN'::DOUBLE
                 ELSE 2 * precision * recall / (precision + recall) END AS f1
  FROM (SELECT {g}label, tp, fp, fn,
               CASE WHEN tp + fp = 0 THEN 'NaN'::DOUBLE ELSE tp / (tp + fp) END AS precision,
               CASE WHEN tp + fn = 0 THEN 'NaN'::DOUBLE ELSE tp / (tp + fn) END AS recall
        FROM counts)),
micro_counts AS (SELECT {g}sum(tp) AS tp, sum(fp) AS fp, sum(fn) AS fn FROM counts {'GROUP BY ' + by if by else ''}),
micro AS (
  SELECT *, CASE WHEN isnan(precision + recall) OR precision + recall = 0 THEN 'NaN'::DOUBLE
                 ELSE 2 * precision * recall / (precision + recall) END AS f1
  FROM (SELECT {g}CASE WHEN tp + fp = 0 THEN 'NaN'::DOUBLE ELSE tp / (tp + fp) END AS precision,
               CASE WHEN tp + fn = 0 THEN 'NaN'::DOUBLE ELSE tp / (tp + fn) END AS recall
        FROM micro_counts)),
report AS (
  SELECT {g}'class' AS scope, label, precision, recall, f1 FROM metrics
  UNION ALL
  SELECT {g}'macro', NULL, avg(precision), avg(recall), avg(f1) FROM metrics {'GROUP BY ' + by if by else ''}
  UNION ALL
  SELECT {g}'micro', NULL, precision, recall, f1 FROM micro)"""


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(parts) + "\n"


SCAN_DOCUMENTS_SQL = _with(TRAIN_DOCS) + "SELECT doc_id, label, doc_name, text FROM train_docs"

SCAN_LINES_SQL = _with(
    TRAIN_DOCS,
    """parts AS (
  SELECT doc_id, label, string_split_regex(text, '\\r\\n|\\r|\\n') AS p, text FROM train_docs WHERE text <> ''),
trimmed AS (
  SELECT doc_id, label, CASE WHEN p[-1] = '' THEN p[1:len(p) - 1] ELSE p END AS p FROM parts)""",
) + "SELECT doc_id, label, CAST(generate_subscripts(p, 1) AS BIGINT) AS line_no, unnest(p) AS line FROM trimmed"

LABEL_FROM_PATH_SQL = """SELECT DISTINCT 'train' AS split, path, string_split(path, '/')[-2] AS label,
       string_split(path, '/')[-1] AS doc_name FROM train_files
UNION ALL
SELECT DISTINCT 'test', path, string_split(path, '/')[-2], string_split(path, '/')[-1] FROM test_files"""

TOKENIZE_SQL = _with(TEST_DOCS) + f"""SELECT doc_id, label, token, count(*) AS tf
FROM (SELECT doc_id, label, unnest({TOKENS}) AS token FROM test_docs) GROUP BY doc_id, label, token"""

COUNT_CLASS_LINES_RAW_SQL = (
    SCAN_LINES_SQL.replace("SELECT doc_id, label, CAST(generate_subscripts", "SELECT label, line, count(*) AS n FROM (SELECT doc_id, label, CAST(generate_subscripts", 1)
    + ") WHERE line <> '' GROUP BY label, line"
)

COUNT_CLASS_DOCUMENTS_SQL = _with(_TRAIN_MODEL) + "SELECT label, n_docs FROM doc_counts"
COUNT_CLASS_TOKENS_SQL = _with(_TRAIN_MODEL) + "SELECT label, token, n FROM token_counts"
CLASS_PRIORS_SQL = _with(_TRAIN_MODEL) + (
    "SELECT label, n_docs, n_docs / (SELECT sum(n_docs) FROM doc_counts) AS prior FROM doc_counts"
)
CLASS_DENOMINATORS_SQL = _with(_TRAIN_MODEL, _MODEL_TERMS) + (
    "SELECT label, n_tokens, vocab_size, denominator FROM denominators"
)
TOKEN_LIKELIHOODS_SQL = _with(_TRAIN_MODEL, _MODEL_TERMS) + (
    "SELECT label, token, (n + 1) / denominator AS likelihood FROM token_counts JOIN denominators USING (label)"
)
UNSEEN_LIKELIHOODS_SQL = _with(_TRAIN_MODEL, _MODEL_TERMS) + (
    "SELECT label, 1 / denominator AS unseen_likelihood FROM denominators"
)
TOP_TOKENS_PER_CLASS_SQL = _with(_TRAIN_MODEL) + """SELECT label, rank, token, n FROM (
  SELECT label, CAST(row_number() OVER (PARTITION BY label ORDER BY n DESC, token) AS INTEGER) AS rank, token, n
  FROM token_counts) WHERE rank <= 20"""

MOST_INFORMATIVE_TOKENS_SQL = _with(
    _TRAIN_MODEL,
    _MODEL_TERMS,
    """other AS (
  SELECT c.label, k.token, k.n,
         (SELECT coalesce(sum(o.n), 0) FROM token_counts o WHERE o.token = k.token AND o.label <> c.label) AS m_w
  FROM denominators c JOIN token_counts k ON k.label = c.label),
other_totals AS (
  SELECT c.label,
         (SELECT sum(n) FROM token_counts o WHERE o.label <> c.label) AS m_total,
         (SELECT count(DISTINCT token) FROM token_counts o WHERE o.label <> c.label) AS u_vocab
  FROM denominators c),
weights AS (
  SELECT o.label, o.token,
         ln((o.n + 1) / d.denominator) - ln((o.m_w + 1) / (t.m_total + t.u_vocab)) AS weight
  FROM other o JOIN denominators d USING (label) JOIN other_totals t USING (label))""",
) + """SELECT label, rank, token, weight FROM (
  SELECT label, CAST(row_number() OVER (PARTITION BY label ORDER BY round(weight, 10) DESC, token) AS INTEGER) AS rank, token, weight
  FROM weights) WHERE rank <= 20"""

CLASS_TOKEN_OVERLAP_SQL = _with(
    _TRAIN_MODEL,
    """vocab AS (SELECT DISTINCT label, token FROM token_counts),
labels AS (SELECT label, count(*) AS v FROM vocab GROUP BY label)""",
) + """SELECT a.label AS label_a, b.label AS label_b,
       (SELECT count(*) FROM vocab x JOIN vocab y ON x.token = y.token WHERE x.label = a.label AND y.label = b.label) AS shared,
       (SELECT count(*) FROM vocab x JOIN vocab y ON x.token = y.token WHERE x.label = a.label AND y.label = b.label)
         / (a.v + b.v - (SELECT count(*) FROM vocab x JOIN vocab y ON x.token = y.token WHERE x.label = a.label AND y.label = b.label)) AS jaccard
FROM labels a JOIN labels b ON a.label < b.label"""

_TEST_SCORING = (_TRAIN_MODEL, _MODEL_TERMS, TEST_DOCS, _scores("test_docs"))

SCORE_DOCUMENTS_SQL = _with(*_TEST_SCORING) + "SELECT doc_id, label, candidate, log_score FROM scores"
CLASSIFY_TEST_DOCUMENTS_SQL = _with(*_TEST_SCORING) + "SELECT doc_id, label, predicted, log_score FROM predictions"
TRAIN_PREDICT_EVALUATE_SQL = _with(*_TEST_SCORING, _report("predictions")) + "SELECT * FROM report"
CONFUSION_COUNTS_SQL = _with(*_TEST_SCORING, _report("predictions")) + "SELECT label, tp, fp, fn FROM counts"
CONFUSION_MATRIX_SQL = _with(*_TEST_SCORING) + (
    "SELECT label, predicted, count(*) AS n FROM predictions GROUP BY label, predicted"
)
TOP_K_CANDIDATES_SQL = _with(*_TEST_SCORING) + (
    "SELECT doc_id, CAST(rank AS INTEGER) AS rank, candidate, log_score FROM ranked WHERE rank <= 3"
)
PREDICTION_MARGIN_SQL = _with(*_TEST_SCORING) + """SELECT doc_id, label,
       max(CASE WHEN rank = 1 THEN candidate END) AS predicted,
       max(CASE WHEN rank = 2 THEN candidate END) AS runner_up,
       max(CASE WHEN rank = 1 THEN log_score END) - max(CASE WHEN rank = 2 THEN log_score END) AS margin
FROM ranked WHERE rank <= 2 GROUP BY doc_id, label"""
CLASS_POSTERIORS_SQL = _with(*_TEST_SCORING) + """SELECT doc_id, candidate, e / sum(e) OVER (PARTITION BY doc_id) AS posterior
FROM (SELECT doc_id, candidate, exp(log_score - max(log_score) OVER (PARTITION BY doc_id)) AS e FROM scores)"""
MISCLASSIFIED_DOCUMENTS_SQL = _with(*_TEST_SCORING) + """SELECT p.doc_id, p.label, p.predicted, p.log_score,
       s.log_score AS true_score
FROM predictions p LEFT JOIN scores s ON s.doc_id = p.doc_id AND s.candidate = p.label
WHERE p.predicted <> p.label"""
CLASS_CONFUSION_PAIRS_SQL = _with(
    *_TEST_SCORING,
    """vocab AS (SELECT DISTINCT label, token FROM token_counts),
sizes AS (SELECT label, count(*) AS v FROM vocab GROUP BY label),
pairs AS (SELECT least(label, predicted) AS label_a, greatest(label, predicted) AS label_b,
                 count(*) FILTER (label < predicted) AS n_a_as_b, count(*) FILTER (label > predicted) AS n_b_as_a,
                 count(*) AS n_confused
          FROM predictions WHERE label <> predicted GROUP BY ALL),
common AS (SELECT p.label_a, p.label_b, count(*) AS shared
           FROM pairs p JOIN vocab x ON x.label = p.label_a JOIN vocab y ON y.label = p.label_b AND y.token = x.token
           GROUP BY ALL)""",
) + """SELECT row_number() OVER (ORDER BY n_confused DESC, label_a, label_b) AS rank, p.*,
       coalesce(shared, 0) AS shared, coalesce(shared / (a.v + b.v - shared), 0) AS jaccard
FROM pairs p LEFT JOIN common USING (label_a, label_b)
LEFT JOIN sizes a ON a.label = p.label_a LEFT JOIN sizes b ON b.label = p.label_b"""
ACCURACY_BY_LENGTH_SQL = _with(*_TEST_SCORING) + f"""SELECT bucket, count(*) AS n_docs,
       sum(CASE WHEN predicted = label THEN 1 ELSE 0 END) AS n_correct,
       sum(CASE WHEN predicted = label THEN 1 ELSE 0 END) / count(*) AS accuracy
FROM (SELECT p.*, CASE WHEN len(t) = 0 THEN '0' WHEN len(t) < 10 THEN '1-9' WHEN len(t) < 100 THEN '10-99'
                       WHEN len(t) < 1000 THEN '100-999' ELSE '1000+' END AS bucket
      FROM predictions p JOIN (SELECT doc_id, {TOKENS} AS t FROM test_docs) USING (doc_id))
GROUP BY bucket"""
CLASS_REPORT_BY_SUBTREE_SQL = _with(
    *_TEST_SCORING,
    "sub_pred AS (SELECT *, string_split(doc_id, '/')[5] AS subtree FROM predictions)",
    _report("sub_pred", "subtree"),
) + "SELECT subtree, scope, label, precision, recall, f1 FROM report"

PREPARE_TEST_DOCUMENTS_SQL = _with(TEST_DOCS) + f"""SELECT doc_id, label, doc_name, CAST(len({TOKENS}) AS BIGINT) AS n_tokens,
       array_to_string({TOKENS}, ' ') AS text FROM test_docs"""

CORPUS_CLASS_BALANCE_SQL = _with(
    TRAIN_DOCS,
    TEST_DOCS,
    """tr AS (SELECT label, count(*) AS n_train FROM train_docs GROUP BY label),
te AS (SELECT label, count(*) AS n_test FROM test_docs GROUP BY label)""",
) + """SELECT coalesce(tr.label, te.label) AS label, coalesce(n_train, 0) AS n_train, coalesce(n_test, 0) AS n_test,
       coalesce(n_train, 0) / (SELECT sum(n_train) FROM tr) AS train_share,
       coalesce(n_test, 0) / (SELECT sum(n_test) FROM te) AS test_share
FROM tr FULL OUTER JOIN te ON tr.label = te.label"""

LABEL_COLLISION_AUDIT_SQL = _with(
    TRAIN_DOCS,
    TEST_DOCS,
    """tr AS (SELECT label, count(*) AS n_train FROM train_docs GROUP BY label),
te AS (SELECT label, count(*) AS n_test FROM test_docs GROUP BY label),
labels AS (
  SELECT coalesce(tr.label, te.label) AS label, coalesce(n_train, 0) AS n_train, coalesce(n_test, 0) AS n_test
  FROM tr FULL OUTER JOIN te ON tr.label = te.label),
folded AS (SELECT *, lower(nfc_normalize(label)) AS folded FROM labels)""",
) + """SELECT label, folded, n_train, n_test FROM folded
WHERE folded IN (SELECT folded FROM folded GROUP BY folded HAVING count(*) > 1)"""


CUMULATIVE_CLASS_COUNTS_BY_MONTH_SQL = _with(
    TRAIN_DOCS,
    """monthly AS (
  SELECT label, CAST(date_trunc('month', listed_at AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS n
  FROM train_docs GROUP BY ALL),
firsts AS (SELECT label, min(month) AS m0 FROM monthly GROUP BY label),
grid AS (
  SELECT label, CAST(unnest(generate_series(m0, DATE '2026-12-01', INTERVAL 1 MONTH)) AS DATE) AS month FROM firsts)""",
) + """SELECT g.month, g.label,
       (SELECT sum(n) FROM monthly m WHERE m.label = g.label AND m.month <= g.month) AS n_docs,
       (SELECT sum(n) FROM monthly m WHERE m.label = g.label AND m.month <= g.month)
         / (SELECT sum(n) FROM monthly m WHERE m.month <= g.month) AS share
FROM grid g"""

_SAVED_STATUS = """class_parsed AS (
  SELECT line_id, 'class' AS kind, file_path, line, string_split(line, chr(9)) AS f FROM model_class_lines),
token_parsed AS (
  SELECT line_id, 'token' AS kind, file_path, line, string_split(line, chr(9)) AS f FROM model_token_lines),
parsed AS (
  SELECT *, 2 AS want, 0 AS min_n FROM class_parsed UNION ALL SELECT *, 3, 1 FROM token_parsed),
judged AS (
  SELECT *,
    CASE
      WHEN starts_with(string_split(file_path, '/')[-1], '.') OR starts_with(string_split(file_path, '/')[-1], '_') THEN 'skipped'
      WHEN line = '' THEN 'blank'
      WHEN len(f) <> want OR list_contains(f, '') THEN 'bad_fields'
      WHEN NOT regexp_full_match(f[-1], '[0-9]+') OR try_cast(f[-1] AS BIGINT) IS NULL
           OR try_cast(f[-1] AS BIGINT) < min_n THEN 'bad_count'
    END AS pre,
    f[1] AS label, CASE WHEN want = 3 THEN f[2] END AS token, try_cast(f[-1] AS BIGINT) AS n
  FROM parsed),
valid AS (
  SELECT *, min(line_id) OVER (PARTITION BY kind, line) AS first_id,
         count(DISTINCT n) OVER (PARTITION BY kind, label, coalesce(token, '')) AS n_counts
  FROM judged WHERE pre IS NULL),
status AS (
  SELECT line_id, kind, CASE WHEN line_id <> first_id THEN 'duplicate' WHEN n_counts > 1 THEN 'conflict' ELSE 'ok' END AS status,
         label, token, n
  FROM valid
  UNION ALL
  SELECT line_id, kind, pre, NULL, NULL, NULL FROM judged WHERE pre IS NOT NULL),
saved_classes AS (SELECT label, n AS n_docs FROM status WHERE kind = 'class' AND status = 'ok'),
saved_tokens AS (SELECT label, token, n FROM status WHERE kind = 'token' AND status = 'ok')"""

VALIDATE_SAVED_MODEL_SQL = _with(_SAVED_STATUS) + "SELECT line_id, kind, status FROM status"
LOAD_SAVED_TOKEN_COUNTS_SQL = _with(_SAVED_STATUS) + "SELECT label, token, n FROM saved_tokens"
SAVED_MODEL_CONSISTENCY_SQL = _with(
    _SAVED_STATUS,
    "tok AS (SELECT label, count(*) AS n_pairs, CAST(sum(n) AS BIGINT) AS n_tokens FROM saved_tokens GROUP BY label)",
) + """SELECT coalesce(c.label, t.label) AS label, c.n_docs, coalesce(t.n_pairs, 0) AS n_pairs,
       coalesce(t.n_tokens, 0) AS n_tokens, c.n_docs IS NOT NULL AND coalesce(t.n_tokens, 0) > 0 AS candidate
FROM saved_classes c FULL OUTER JOIN tok t ON c.label = t.label"""

_SAVED_MODEL_TERMS = """doc_counts AS (SELECT label, n_docs FROM saved_classes),
token_counts AS (SELECT label, token, n FROM saved_tokens),
denominators AS (
  SELECT label, CAST(sum(n) AS BIGINT) + count(*) AS denominator FROM token_counts GROUP BY label),
candidates AS (
  SELECT d.label AS candidate,
         CASE WHEN c.n_docs > 0 THEN ln(c.n_docs / (SELECT sum(n_docs) FROM doc_counts)) ELSE '-Infinity'::DOUBLE END AS log_prior,
         d.denominator
  FROM denominators d JOIN doc_counts c USING (label))"""

_SAVED_TEST_SCORING = (_SAVED_STATUS, _SAVED_MODEL_TERMS, TEST_DOCS, _scores("test_docs"))
PREDICT_WITH_SAVED_MODEL_SQL = _with(*_SAVED_TEST_SCORING) + "SELECT doc_id, label, predicted, log_score FROM predictions"
EVALUATE_SAVED_MODEL_ON_TEST_SQL = _with(*_SAVED_TEST_SCORING, _report("predictions")) + "SELECT * FROM report"

_CURRENT_VERSIONS = """current_docs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY sent_at DESC, received_at DESC, text ASC NULLS LAST,
                                 channel ASC NULLS LAST, known_label ASC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY doc_id) AS n_deliveries
    FROM incoming_docs) WHERE rn = 1)"""

CLASSIFY_INCOMING_WITH_SAVED_MODEL_SQL = _with(
    _SAVED_STATUS, _SAVED_MODEL_TERMS, _CURRENT_VERSIONS, _scores("current_docs", "doc_id")
) + "SELECT doc_id, predicted, log_score FROM predictions"

DEDUPE_INCOMING_DOCS_SQL = _with(_CURRENT_VERSIONS) + (
    "SELECT doc_id, sent_at, received_at, channel, text, known_label, n_deliveries FROM current_docs"
)

_INCOMING_SCORING = (_TRAIN_MODEL, _MODEL_TERMS, _CURRENT_VERSIONS, _scores("current_docs", "doc_id"))
CLASSIFY_INCOMING_STREAM_SQL = _with(*_INCOMING_SCORING) + """SELECT p.doc_id, c.sent_at, p.predicted, p.log_score
FROM predictions p JOIN current_docs c USING (doc_id)"""

_LABELLED = """labelled AS (
  SELECT c.*, p.predicted FROM current_docs c JOIN predictions p USING (doc_id) WHERE c.known_label IS NOT NULL)"""
PER_CHANNEL_ACCURACY_SQL = _with(*_INCOMING_SCORING, _LABELLED) + """SELECT channel, count(*) AS n_labelled,
       sum(CASE WHEN predicted = known_label THEN 1 ELSE 0 END) AS n_correct,
       sum(CASE WHEN predicted = known_label THEN 1 ELSE 0 END) / count(*) AS accuracy
FROM labelled GROUP BY channel"""
DAILY_ONLINE_ACCURACY_SQL = _with(*_INCOMING_SCORING, _LABELLED) + """SELECT CAST(sent_at AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS n_labelled, sum(CASE WHEN predicted = known_label THEN 1 ELSE 0 END) AS n_correct,
       sum(CASE WHEN predicted = known_label THEN 1 ELSE 0 END) / count(*) AS accuracy
FROM labelled GROUP BY day"""
EVALUATE_INCOMING_FEEDBACK_SQL = _with(*_INCOMING_SCORING, _LABELLED, _report("labelled", label="known_label")) + (
    "SELECT * FROM report"
)
PREDICTION_DRIFT_BY_DAY_SQL = _with(
    *_INCOMING_SCORING,
    """daily AS (
  SELECT CAST(c.sent_at AT TIME ZONE 'UTC' AS DATE) AS day, p.predicted
  FROM current_docs c JOIN predictions p USING (doc_id)),
priors AS (SELECT label, n_docs / (SELECT sum(n_docs) FROM doc_counts) AS prior FROM doc_counts)""",
) + """SELECT day, predicted, count(*) AS n_docs,
       count(*) / (SELECT count(*) FROM daily d2 WHERE d2.day = d.day) AS share, p.prior,
       count(*) / (SELECT count(*) FROM daily d2 WHERE d2.day = d.day) / p.prior AS ratio
FROM daily d LEFT JOIN priors p ON p.label = d.predicted GROUP BY day, predicted, p.prior"""

STREAM_OOV_RATE_BY_DAY_SQL = _with(
    _TRAIN_MODEL,
    _CURRENT_VERSIONS,
    """vocab AS (SELECT DISTINCT token FROM token_counts),
occ AS (SELECT doc_id, CAST(sent_at AT TIME ZONE 'UTC' AS DATE) AS day, unnest(coalesce(""" + TOKENS + """, [])) AS token FROM current_docs),
days AS (SELECT CAST(sent_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_docs FROM current_docs GROUP BY day),
occ_stats AS (
  SELECT day, count(*) AS n_tokens, count(*) FILTER (WHERE token NOT IN (SELECT token FROM vocab)) AS n_unknown
  FROM occ GROUP BY day)""",
) + """SELECT d.day, d.n_docs, coalesce(o.n_tokens, 0) AS n_tokens, coalesce(o.n_unknown, 0) AS n_unknown,
       CASE WHEN coalesce(o.n_tokens, 0) = 0 THEN NULL ELSE o.n_unknown / o.n_tokens END AS rate
FROM days d LEFT JOIN occ_stats o USING (day)"""

INCOMING_DELIVERY_AUDIT_SQL = """SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_rows,
       count(DISTINCT doc_id) AS n_doc_ids,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(sent_at) > 3600000000) AS n_late,
       count(*) FILTER (WHERE text IS NULL) AS n_null_text,
       count(*) FILTER (WHERE text IS NOT NULL AND regexp_full_match(text, '[ \\t\\n\\r\\f\\x0B]*')) AS n_empty_text,
       count(*) FILTER (WHERE known_label IS NULL) AS n_unlabelled
FROM incoming_docs GROUP BY day"""

_PREDICTION_STATUS = """pred_parsed AS (
  SELECT line_id, regexp_extract(file_path, '/runs/([^/]+)/', 1) AS run, file_path, line,
         string_split(line, chr(9)) AS f FROM prediction_lines),
pred_judged AS (
  SELECT *,
    CASE
      WHEN starts_with(string_split(file_path, '/')[-1], '.') OR starts_with(string_split(file_path, '/')[-1], '_') THEN 'skipped'
      WHEN line = '' THEN 'blank'
      WHEN len(f) <> 4 OR f[1] = '' OR f[2] = '' OR f[3] = '' THEN 'bad_fields'
      WHEN NOT (regexp_full_match(f[4], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                OR regexp_full_match(f[4], '[+-]?(NaN|Infinity)')) THEN 'bad_score'
    END AS pre
  FROM pred_parsed),
pred_status AS (
  SELECT line_id, run, CASE WHEN line_id <> min(line_id) OVER (PARTITION BY run, line) THEN 'duplicate' ELSE 'ok' END AS status, f
  FROM pred_judged WHERE pre IS NULL
  UNION ALL
  SELECT line_id, run, pre, f FROM pred_judged WHERE pre IS NOT NULL),
saved_preds AS (
  SELECT line_id, run, f[1] AS label, f[2] AS doc_name, f[3] AS predicted, CAST(f[4] AS DOUBLE) AS log_score
  FROM pred_status WHERE status = 'ok')"""

VALIDATE_PREDICTION_LINES_SQL = _with(_PREDICTION_STATUS) + "SELECT line_id, run, status FROM pred_status"
LOAD_SAVED_PREDICTIONS_SQL = _with(_PREDICTION_STATUS) + "SELECT * FROM saved_preds"
EVALUATE_SAVED_PREDICTIONS_SQL = _with(_PREDICTION_STATUS, _report("saved_preds", "run")) + (
    "SELECT run, scope, label, precision, recall, f1 FROM report"
)
BEST_RUN_PER_CLASS_SQL = _with(_PREDICTION_STATUS, _report("saved_preds", "run")) + """SELECT label,
       arg_min(run, (-f1, run)) FILTER (WHERE NOT isnan(f1)) AS best_run,
       min(-f1) FILTER (WHERE NOT isnan(f1)) * -1 AS f1, count(*) AS n_runs
FROM report WHERE scope = 'class' GROUP BY label"""
COMPARE_PREDICTION_RUNS_SQL = _with(
    _PREDICTION_STATUS,
    """docs AS (
  SELECT run, label, doc_name, min(predicted) AS predicted FROM saved_preds
  GROUP BY run, label, doc_name HAVING count(DISTINCT predicted) = 1),
runs AS (SELECT run AS run_a, lead(run) OVER (ORDER BY run) AS run_b FROM (SELECT DISTINCT run FROM docs))""",
) + """SELECT r.run_a, r.run_b, count(b.doc_name) AS n_common,
       count(*) FILTER (WHERE a.predicted <> b.predicted) AS n_changed,
       count(*) FILTER (WHERE a.predicted <> a.label AND b.predicted = b.label) AS n_fixed,
       count(*) FILTER (WHERE a.predicted = a.label AND b.predicted <> b.label) AS n_broken
FROM runs r LEFT JOIN docs a ON a.run = r.run_a
LEFT JOIN docs b ON b.run = r.run_b AND b.label = a.label AND b.doc_name = a.doc_name
WHERE r.run_b IS NOT NULL GROUP BY r.run_a, r.run_b"""

WRITE_STAGE_TSV_SQL = _with(_TRAIN_MODEL) + "SELECT label || chr(9) || token || chr(9) || n AS line FROM token_counts"

_NEW_DOCS = "new_docs AS (SELECT * FROM train_docs WHERE listed_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00')"
UPDATE_CLASS_COUNTS_INCREMENTALLY_SQL = _with(_SAVED_STATUS, TRAIN_DOCS, _NEW_DOCS) + """SELECT label, CAST(sum(n) AS BIGINT) AS n_docs FROM (
  SELECT label, n_docs AS n FROM saved_classes UNION ALL SELECT label, 1 FROM new_docs) GROUP BY label"""
UPDATE_TOKEN_COUNTS_INCREMENTALLY_SQL = _with(_SAVED_STATUS, TRAIN_DOCS, _NEW_DOCS) + f"""SELECT label, token, CAST(sum(n) AS BIGINT) AS n FROM (
  SELECT label, token, n FROM saved_tokens
  UNION ALL SELECT label, unnest({TOKENS}), 1 FROM new_docs) GROUP BY label, token"""
REMOVE_DOCUMENTS_FROM_MODEL_SQL = _with(TRAIN_DOCS) + f"""SELECT label, token, count(*) AS n FROM (
  SELECT label, unnest({TOKENS}) AS token FROM train_docs WHERE string_split(doc_id, '/')[5] <> '2025a')
GROUP BY label, token"""
FOLD_FEEDBACK_INTO_MODEL_SQL = _with(_TRAIN_MODEL, _CURRENT_VERSIONS) + f"""SELECT label, token, CAST(sum(n) AS BIGINT) AS n FROM (
  SELECT label, token, n FROM token_counts
  UNION ALL SELECT known_label, unnest(coalesce({TOKENS}, [])), 1 FROM current_docs WHERE known_label IS NOT NULL)
GROUP BY label, token"""

VALIDATE_CORPUS_FILES_SQL = """WITH files AS (
  SELECT 'train' AS split, file_id, any_value(path) AS path, any_value(body) AS body, count(*) AS n_listings
  FROM train_files GROUP BY file_id
  UNION ALL
  SELECT 'test', file_id, any_value(path), any_value(body), count(*) FROM test_files GROUP BY file_id),
judged AS (
  SELECT *, CASE WHEN body IS NULL THEN NULL ELSE """ + _decoded("body") + """ END AS text FROM files)
SELECT split, file_id, path, string_split(path, '/')[-2] AS label, n_listings,
  CASE
    WHEN starts_with(string_split(path, '/')[-1], '_') OR starts_with(string_split(path, '/')[-1], '.') THEN 'hidden'
    WHEN body IS NULL THEN 'unreadable'
    WHEN octet_length(body) = 0 THEN 'empty'
    WHEN try(decode(body)) IS NULL THEN 'invalid_utf8'
    WHEN len(""" + TOKENS + """) = 0 THEN 'no_tokens'
    ELSE 'ok' END AS status,
  CASE WHEN starts_with(string_split(path, '/')[-1], '_') OR starts_with(string_split(path, '/')[-1], '.') OR body IS NULL
            OR octet_length(body) = 0 THEN 0 ELSE len(""" + TOKENS + """) END AS n_tokens
FROM judged"""


def _counts_of(docs: str) -> str:
    """Both count tables of a model trained on ``docs``."""
    return f"""doc_counts AS (SELECT label, count(*) AS n_docs FROM {docs} GROUP BY label),
token_counts AS (SELECT label, token, count(*) AS n FROM (SELECT label, unnest({TOKENS}) AS token FROM {docs}) GROUP BY label, token)"""


def _fold_scoring(fold: int, folds: int) -> tuple[str, ...]:
    """Documents of one fold, scored by a model of the others."""
    return (
        f"""fold_train AS (SELECT * FROM train_docs WHERE file_id % {folds} <> {fold}),
fold_test AS (SELECT * FROM train_docs WHERE file_id % {folds} = {fold})""",
        _counts_of("fold_train"),
        _MODEL_TERMS,
        _scores("fold_test"),
    )


def kfold_sql(folds: int = 5) -> str:
    """k-fold cross-validation: one literal train/score/report per fold."""
    parts = [
        _with(TRAIN_DOCS, *_fold_scoring(f, folds), _report("predictions"))
        + f"SELECT CAST({f} AS INTEGER) AS fold, scope, label, precision, recall, f1 FROM report"
        for f in range(folds)
    ]
    return "\nUNION ALL\n".join(f"SELECT * FROM ({p})" for p in parts)


KFOLD_CROSS_VALIDATION_SQL = kfold_sql()


def learning_curve_sql(cutoffs: tuple[str, ...]) -> str:
    parts = []
    for c in cutoffs:
        parts.append(
            _with(
                TRAIN_DOCS,
                TEST_DOCS,
                f"""cut_train AS (SELECT * FROM train_docs WHERE listed_at < TIMESTAMPTZ '{c} 00:00:00+00'),
doc_counts AS (SELECT label, count(*) AS n_docs FROM cut_train GROUP BY label),
token_counts AS (SELECT label, token, count(*) AS n FROM (SELECT label, unnest({TOKENS}) AS token FROM cut_train) GROUP BY label, token)""",
                _MODEL_TERMS,
                _scores("test_docs"),
            )
            + f"""SELECT TIMESTAMPTZ '{c} 00:00:00+00' AS cutoff, (SELECT count(*) FROM cut_train) AS n_train,
       (SELECT count(*) FROM test_docs) AS n_test,
       (SELECT count(*) FROM predictions WHERE predicted = label) / (SELECT count(*) FROM test_docs) AS accuracy"""
        )
    return "\nUNION ALL\n".join(f"SELECT * FROM ({p})" for p in parts)


LEARNING_CURVE_SQL = learning_curve_sql(
    ("2025-04-01", "2025-07-01", "2025-10-01", "2026-01-01", "2026-04-01", "2026-07-01", "2026-10-01", "2027-01-01")
)

_MARGINS = """SELECT doc_id, max(candidate) FILTER (rank = 1) AS predicted,
       round(max(log_score) FILTER (rank = 1) - max(log_score) FILTER (rank = 2), 4) AS margin
FROM ranked GROUP BY doc_id"""
ROUTE_INCOMING_FOR_REVIEW_SQL = _with(
    f"tested AS (SELECT *, round(margin, 4) AS m FROM ({PREDICTION_MARGIN_SQL}))",
    """reached AS (
  SELECT predicted, m, sum(CASE WHEN label = predicted THEN 1 ELSE 0 END) OVER above AS n_right, count(*) OVER above AS n
  FROM tested WHERE m IS NOT NULL
  WINDOW above AS (PARTITION BY predicted ORDER BY m DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
thresholds AS (SELECT predicted, min(m) AS threshold FROM reached WHERE 100 * n_right >= 95 * n GROUP BY predicted)""",
    f"incoming AS ({_with(*_INCOMING_SCORING)}{_MARGINS})",
) + """SELECT doc_id, predicted, margin, threshold,
       CASE WHEN margin >= threshold THEN 'accept' ELSE 'review' END AS route
FROM incoming LEFT JOIN thresholds USING (predicted)"""


def suspects_sql(folds: int = 5) -> str:
    """Documents with tokens that a model of the other folds gives another label."""
    parts = [
        _with(*_fold_scoring(f, folds))
        + f"""SELECT doc_id FROM predictions JOIN fold_test USING (doc_id)
WHERE predicted <> predictions.label AND len({TOKENS}) > 0"""
        for f in range(folds)
    ]
    return "\nUNION ALL\n".join(f"SELECT * FROM ({p})" for p in parts)


RETRAIN_WITHOUT_SUSPECT_FILES_SQL = _with(
    TRAIN_DOCS,
    TEST_DOCS,
    f"suspects AS ({suspects_sql()})",
    "clean_docs AS (SELECT * FROM train_docs WHERE doc_id NOT IN (SELECT doc_id FROM suspects))",
    *[
        f"""{name} AS ({_with(_counts_of(docs), _MODEL_TERMS, _scores('test_docs'))}
  SELECT label, count(*) AS n FROM predictions WHERE predicted = label GROUP BY label)"""
        for name, docs in (("full_hits", "train_docs"), ("clean_hits", "clean_docs"))
    ],
    """labels AS (SELECT label FROM train_docs UNION SELECT label FROM test_docs)""",
) + """SELECT label, (SELECT count(*) FROM train_docs d WHERE d.label = l.label) AS n_train,
       (SELECT count(*) FROM train_docs d WHERE d.label = l.label AND d.doc_id IN (SELECT doc_id FROM suspects)) AS n_suspect,
       (SELECT count(*) FROM test_docs d WHERE d.label = l.label) AS n_test,
       coalesce(f.n, 0) AS n_correct_full, coalesce(c.n, 0) AS n_correct_clean
FROM labels l LEFT JOIN full_hits f USING (label) LEFT JOIN clean_hits c USING (label)"""

# The updated model of every month is trained from scratch.
REPLAY_MONTHLY_FEEDBACK_SQL = _with(
    TRAIN_DOCS,
    _CURRENT_VERSIONS,
    f"""feedback AS (
  SELECT doc_id, known_label AS label, text, CAST(date_trunc('month', sent_at AT TIME ZONE 'UTC') AS DATE) AS month
  FROM current_docs WHERE known_label IS NOT NULL),
months AS (SELECT DISTINCT month FROM feedback),
monthly_docs AS (
  SELECT month, label, text, 'fixed' AS model FROM months, train_docs
  UNION ALL SELECT month, label, text, 'updated' FROM months, train_docs
  UNION ALL SELECT m.month, label, text, 'updated' FROM months m JOIN feedback f ON f.month < m.month),
doc_counts AS (SELECT model, month, label, count(*) AS n_docs FROM monthly_docs GROUP BY ALL),
token_counts AS (
  SELECT model, month, label, token, count(*) AS n
  FROM (SELECT model, month, label, unnest({TOKENS}) AS token FROM monthly_docs) GROUP BY ALL),
totals AS (SELECT model, month, sum(n_docs) AS total FROM doc_counts GROUP BY ALL),
terms AS (
  SELECT model, month, label AS candidate, ln(n_docs / total) AS log_prior, denominator
  FROM (SELECT model, month, label, sum(n) + count(*) AS denominator FROM token_counts GROUP BY ALL)
  JOIN doc_counts USING (model, month, label) JOIN totals USING (model, month)),
doc_tokens AS (SELECT doc_id, month, unnest({TOKENS}) AS token FROM feedback),
parts AS (
  SELECT d.doc_id, t.model, t.candidate, sum(ln((coalesce(n, 0) + 1) / denominator)) AS part
  FROM doc_tokens d JOIN terms t USING (month)
  LEFT JOIN token_counts k ON k.model = t.model AND k.month = d.month AND k.label = t.candidate AND k.token = d.token
  GROUP BY ALL),
best AS (
  SELECT f.doc_id, f.month, f.label, t.model, t.candidate,
         row_number() OVER (PARTITION BY f.doc_id, t.model ORDER BY log_prior + coalesce(part, 0) DESC, t.candidate) AS place
  FROM feedback f JOIN terms t USING (month)
  LEFT JOIN parts p ON p.doc_id = f.doc_id AND p.model = t.model AND p.candidate = t.candidate)""",
) + """SELECT month, count(*) FILTER (model = 'fixed') AS n_docs,
       count(*) FILTER (model = 'fixed' AND candidate = label) AS n_correct_fixed,
       count(*) FILTER (model = 'updated' AND candidate = label) AS n_correct_updated
FROM best WHERE place = 1 GROUP BY month"""

_SHARED_VOCABULARY_TERMS = _MODEL_TERMS.replace(
    "CAST(sum(n) AS BIGINT) + count(*) AS denominator",
    "CAST(sum(n) AS BIGINT) + (SELECT count(DISTINCT token) FROM token_counts) AS denominator",
)
_KNOWN_DOCS = f"""known_docs AS (
  SELECT doc_id, label, array_to_string(list_filter({TOKENS}, lambda t: list_contains(vocabulary, t)), ' ') AS text
  FROM test_docs, (SELECT list(DISTINCT token) AS vocabulary FROM token_counts))"""
COMPARE_SMOOTHING_FORMULAS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{formula}' AS formula, * FROM ({_with(*parts)}SELECT label,
  (SELECT count(*) FROM predictions p WHERE p.label = l.label) AS n_docs,
  (SELECT count(*) FROM predictions p WHERE p.predicted = l.label) AS n_predicted,
  (SELECT count(*) FROM predictions p WHERE p.label = l.label AND p.predicted = l.label) AS n_correct
FROM (SELECT candidate AS label FROM candidates UNION SELECT label FROM test_docs) l)"""
    for formula, parts in {
        "own_vocabulary": _TEST_SCORING,
        "global_vocabulary": (_TRAIN_MODEL, _SHARED_VOCABULARY_TERMS, TEST_DOCS, _scores("test_docs")),
        "known_tokens": (_TRAIN_MODEL, _SHARED_VOCABULARY_TERMS, TEST_DOCS, _KNOWN_DOCS, _scores("known_docs")),
    }.items()
)

# Query name -> reference SQL, for every job SQL can state exactly.
REFERENCE_SQL = {
    "scan_documents": SCAN_DOCUMENTS_SQL,
    "scan_lines": SCAN_LINES_SQL,
    "label_from_path": LABEL_FROM_PATH_SQL,
    "tokenize": TOKENIZE_SQL,
    "count_class_lines_raw": COUNT_CLASS_LINES_RAW_SQL,
    "validate_corpus_files": VALIDATE_CORPUS_FILES_SQL,
    "label_collision_audit": LABEL_COLLISION_AUDIT_SQL,
    "corpus_class_balance": CORPUS_CLASS_BALANCE_SQL,
    "cumulative_class_counts_by_month": CUMULATIVE_CLASS_COUNTS_BY_MONTH_SQL,
    "count_class_documents": COUNT_CLASS_DOCUMENTS_SQL,
    "count_class_tokens": COUNT_CLASS_TOKENS_SQL,
    "class_priors": CLASS_PRIORS_SQL,
    "class_denominators": CLASS_DENOMINATORS_SQL,
    "token_likelihoods": TOKEN_LIKELIHOODS_SQL,
    "unseen_likelihoods": UNSEEN_LIKELIHOODS_SQL,
    "top_tokens_per_class": TOP_TOKENS_PER_CLASS_SQL,
    "most_informative_tokens": MOST_INFORMATIVE_TOKENS_SQL,
    "class_token_overlap": CLASS_TOKEN_OVERLAP_SQL,
    "score_documents": SCORE_DOCUMENTS_SQL,
    "classify_test_documents": CLASSIFY_TEST_DOCUMENTS_SQL,
    "train_predict_evaluate": TRAIN_PREDICT_EVALUATE_SQL,
    "confusion_counts": CONFUSION_COUNTS_SQL,
    "confusion_matrix": CONFUSION_MATRIX_SQL,
    "top_k_candidates": TOP_K_CANDIDATES_SQL,
    "prediction_margin": PREDICTION_MARGIN_SQL,
    "class_posteriors": CLASS_POSTERIORS_SQL,
    "misclassified_documents": MISCLASSIFIED_DOCUMENTS_SQL,
    "class_confusion_pairs": CLASS_CONFUSION_PAIRS_SQL,
    "accuracy_by_length": ACCURACY_BY_LENGTH_SQL,
    "class_report_by_subtree": CLASS_REPORT_BY_SUBTREE_SQL,
    "prepare_test_documents": PREPARE_TEST_DOCUMENTS_SQL,
    "validate_saved_model": VALIDATE_SAVED_MODEL_SQL,
    "load_saved_token_counts": LOAD_SAVED_TOKEN_COUNTS_SQL,
    "saved_model_consistency": SAVED_MODEL_CONSISTENCY_SQL,
    "predict_with_saved_model": PREDICT_WITH_SAVED_MODEL_SQL,
    "evaluate_saved_model_on_test": EVALUATE_SAVED_MODEL_ON_TEST_SQL,
    "classify_incoming_with_saved_model": CLASSIFY_INCOMING_WITH_SAVED_MODEL_SQL,
    "dedupe_incoming_docs": DEDUPE_INCOMING_DOCS_SQL,
    "compact_upsert_table": DEDUPE_INCOMING_DOCS_SQL,
    "classify_incoming_stream": CLASSIFY_INCOMING_STREAM_SQL,
    "per_channel_accuracy": PER_CHANNEL_ACCURACY_SQL,
    "daily_online_accuracy": DAILY_ONLINE_ACCURACY_SQL,
    "evaluate_incoming_feedback": EVALUATE_INCOMING_FEEDBACK_SQL,
    "prediction_drift_by_day": PREDICTION_DRIFT_BY_DAY_SQL,
    "stream_oov_rate_by_day": STREAM_OOV_RATE_BY_DAY_SQL,
    "incoming_delivery_audit": INCOMING_DELIVERY_AUDIT_SQL,
    "validate_prediction_lines": VALIDATE_PREDICTION_LINES_SQL,
    "load_saved_predictions": LOAD_SAVED_PREDICTIONS_SQL,
    "evaluate_saved_predictions": EVALUATE_SAVED_PREDICTIONS_SQL,
    "best_run_per_class": BEST_RUN_PER_CLASS_SQL,
    "compare_prediction_runs": COMPARE_PREDICTION_RUNS_SQL,
    "write_stage_tsv": WRITE_STAGE_TSV_SQL,
    "update_class_counts_incrementally": UPDATE_CLASS_COUNTS_INCREMENTALLY_SQL,
    "update_token_counts_incrementally": UPDATE_TOKEN_COUNTS_INCREMENTALLY_SQL,
    "remove_documents_from_model": REMOVE_DOCUMENTS_FROM_MODEL_SQL,
    "fold_feedback_into_model": FOLD_FEEDBACK_INTO_MODEL_SQL,
    "kfold_cross_validation": KFOLD_CROSS_VALIDATION_SQL,
    "learning_curve": LEARNING_CURVE_SQL,
    "compare_smoothing_formulas": COMPARE_SMOOTHING_FORMULAS_SQL,
    "route_incoming_for_review": ROUTE_INCOMING_FOR_REVIEW_SQL,
    "retrain_without_suspect_files": RETRAIN_WITHOUT_SUSPECT_FILES_SQL,
    "replay_monthly_feedback": REPLAY_MONTHLY_FEEDBACK_SQL,
}
