"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a plain-SQL statement of a job's result over the raw
source tables, registered as views under their own names. The test suite
runs it next to the Spark job and compares the two row multisets.
"""

# Latest version per natural key, shared by the statements below.
LATEST_ACCOUNTS = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY analytic_account_number
      ORDER BY updated_at DESC NULLS LAST, balance DESC NULLS LAST, organization_id DESC NULLS LAST,
               synthetic_account_number DESC NULLS LAST, created_at DESC NULLS LAST) rn
  FROM analytic_accounts WHERE analytic_account_number IS NOT NULL) WHERE rn = 1
"""

ACCOUNT_DIMENSION = f"""
SELECT CAST(row_number() OVER (ORDER BY analytic_account_number) AS INTEGER) AS analytic_account_key,
       analytic_account_number, organization_id, synthetic_account_number, balance, created_at, updated_at
FROM ({LATEST_ACCOUNTS})
"""

ORGANIZATION_DIMENSION = """
SELECT CAST(row_number() OVER (ORDER BY organization_id) AS INTEGER) AS organization_key,
       organization_id, name, registration_number, address, contact_info, created_at, updated_at
FROM (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY organization_id
      ORDER BY updated_at DESC NULLS LAST, created_at DESC NULLS LAST, name DESC NULLS LAST,
               registration_number DESC NULLS LAST, address DESC NULLS LAST, contact_info DESC NULLS LAST) rn
  FROM organizations WHERE organization_id IS NOT NULL) WHERE rn = 1)
"""

LEDGER_DIMENSION = """
SELECT CAST(row_number() OVER (ORDER BY synthetic_account_number) AS INTEGER) AS synthetic_account_key,
       synthetic_account_number, description, account_type, created_at, updated_at
FROM (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY synthetic_account_number
      ORDER BY updated_at DESC NULLS LAST, created_at DESC NULLS LAST, description DESC NULLS LAST,
               account_type DESC NULLS LAST) rn
  FROM synthetic_accounts WHERE synthetic_account_number IS NOT NULL) WHERE rn = 1)
"""

TYPE_DIMENSION = """
SELECT CAST(row_number() OVER (ORDER BY transaction_type) AS INTEGER) AS transaction_type_key,
       transaction_type, 'Auto-added from staging' AS description
FROM (SELECT DISTINCT transaction_type FROM ledger_transactions WHERE transaction_type IS NOT NULL)
"""

ORGANIZATION_TOTAL_BALANCES = f"""
SELECT o.organization_key, o.organization_id, CAST(sum(a.balance) AS DECIMAL(15,2)) AS total_balance
FROM ({ACCOUNT_DIMENSION}) a JOIN ({ORGANIZATION_DIMENSION}) o ON a.organization_id = o.organization_id
GROUP BY o.organization_key, o.organization_id
"""

LATEST_POSTINGS = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id
      ORDER BY updated_at DESC NULLS LAST, created_at DESC NULLS LAST, amount DESC NULLS LAST,
               analytic_account_number DESC NULLS LAST, transaction_type DESC NULLS LAST,
               transaction_date DESC NULLS LAST, description DESC NULLS LAST) rn
  FROM ledger_transactions) WHERE rn = 1
"""

FULL_FACT = f"""
SELECT p.transaction_id, a.analytic_account_key, CAST(p.transaction_date AS DATE) AS transaction_date,
       t.transaction_type_key, p.amount, CAST(1 AS INTEGER) AS transaction_count, p.created_at, p.updated_at
FROM ({LATEST_POSTINGS}) p
JOIN ({ACCOUNT_DIMENSION}) a ON p.analytic_account_number = a.analytic_account_number
JOIN ({TYPE_DIMENSION}) t ON p.transaction_type = t.transaction_type
WHERE p.transaction_date IS NOT NULL
"""

FACT_LOOKUP_REJECTS = f"""
SELECT p.transaction_id, p.analytic_account_number, p.transaction_type, p.transaction_date,
       CASE WHEN a.analytic_account_key IS NULL THEN 'unknown_account'
            WHEN t.transaction_type_key IS NULL THEN 'unknown_type'
            ELSE 'missing_date' END AS reason
FROM ({LATEST_POSTINGS}) p
LEFT JOIN ({ACCOUNT_DIMENSION}) a ON p.analytic_account_number = a.analytic_account_number
LEFT JOIN ({TYPE_DIMENSION}) t ON p.transaction_type = t.transaction_type
WHERE a.analytic_account_key IS NULL OR t.transaction_type_key IS NULL OR p.transaction_date IS NULL
"""

FACT_INITIAL_LOAD = f"""
SELECT * FROM ({FULL_FACT}) WHERE transaction_date >= DATE '2023-01-01'
"""

ACCOUNT_SCD2_HISTORY = """
WITH r AS (
  SELECT analytic_account_number, coalesce(updated_at, created_at) AS t, organization_id,
         synthetic_account_number, balance
  FROM analytic_accounts
  WHERE analytic_account_number IS NOT NULL AND coalesce(updated_at, created_at) IS NOT NULL),
k AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY analytic_account_number, t
        ORDER BY balance DESC NULLS LAST, organization_id DESC NULLS LAST,
                 synthetic_account_number DESC NULLS LAST) rn FROM r) WHERE rn = 1),
f AS (
  SELECT *, lag(organization_id) OVER w AS po, lag(synthetic_account_number) OVER w AS ps,
         lag(balance) OVER w AS pb, row_number() OVER w AS i
  FROM k WINDOW w AS (PARTITION BY analytic_account_number ORDER BY t)),
o AS (
  SELECT * FROM f WHERE i = 1 OR organization_id IS DISTINCT FROM po
     OR synthetic_account_number IS DISTINCT FROM ps OR balance IS DISTINCT FROM pb)
SELECT analytic_account_number, organization_id, synthetic_account_number, balance, t AS valid_from,
       lead(t) OVER (PARTITION BY analytic_account_number ORDER BY t) AS valid_to,
       lead(t) OVER (PARTITION BY analytic_account_number ORDER BY t) IS NULL AS is_current
FROM o
"""

ACCOUNT_STATE_AS_OF = f"""
SELECT analytic_account_number, organization_id, synthetic_account_number, balance, valid_from
FROM ({ACCOUNT_SCD2_HISTORY})
WHERE valid_from <= TIMESTAMP '2024-07-01 00:00:00'
  AND (valid_to IS NULL OR TIMESTAMP '2024-07-01 00:00:00' < valid_to)
"""

TRANSACTIONS_WITH_ACCOUNT_STATE = f"""
SELECT p.transaction_id, p.analytic_account_number, p.transaction_date, h.organization_id, h.balance, h.valid_from
FROM ({LATEST_POSTINGS}) p
JOIN ({FULL_FACT}) f ON f.transaction_id = p.transaction_id
LEFT JOIN ({ACCOUNT_SCD2_HISTORY}) h ON h.analytic_account_number = p.analytic_account_number
  AND h.valid_from <= p.transaction_date AND (h.valid_to IS NULL OR p.transaction_date < h.valid_to)
"""

DENORMALIZED_ACCOUNTS = f"""
SELECT a.analytic_account_key, a.analytic_account_number, a.balance, a.organization_id,
       a.synthetic_account_number, o.organization_key, o.name AS organization_name, o.registration_number,
       l.synthetic_account_key, l.description AS ledger_description, l.account_type
FROM ({ACCOUNT_DIMENSION}) a
LEFT JOIN ({ORGANIZATION_DIMENSION}) o ON a.organization_id = o.organization_id
LEFT JOIN ({LEDGER_DIMENSION}) l ON a.synthetic_account_number = l.synthetic_account_number
"""

END_OF_DAY_BALANCES = f"""
WITH d AS (SELECT analytic_account_key, transaction_date AS balance_date,
                  CAST(sum(amount) AS DECIMAL(25,2)) AS day_amount
           FROM ({FULL_FACT}) GROUP BY 1, 2)
SELECT analytic_account_key, balance_date, day_amount,
       CAST(sum(day_amount) OVER (PARTITION BY analytic_account_key ORDER BY balance_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(25,2)) AS closing_balance
FROM d
"""

END_OF_DAY_BALANCES_DENSE = f"""
WITH d AS (SELECT analytic_account_key, transaction_date AS balance_date, sum(amount) AS day_amount
           FROM ({FULL_FACT}) WHERE transaction_date <= DATE '2024-12-31' GROUP BY 1, 2),
s AS (SELECT analytic_account_key, min(balance_date) AS first_day FROM d GROUP BY 1),
g AS (SELECT analytic_account_key,
             CAST(unnest(generate_series(CAST(first_day AS TIMESTAMP), TIMESTAMP '2024-12-31',
                                         INTERVAL 1 DAY)) AS DATE) AS balance_date FROM s),
j AS (SELECT g.analytic_account_key, g.balance_date, coalesce(d.day_amount, 0) AS day_amount
      FROM g LEFT JOIN d USING (analytic_account_key, balance_date))
SELECT analytic_account_key, balance_date, CAST(day_amount AS DECIMAL(25,2)) AS day_amount,
       CAST(sum(day_amount) OVER (PARTITION BY analytic_account_key ORDER BY balance_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(25,2)) AS closing_balance
FROM j
"""

ACCOUNT_TURNOVER = f"""
WITH m AS (SELECT analytic_account_key, CAST(date_trunc('month', transaction_date) AS DATE) AS period_month,
                  coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS inflow,
                  coalesce(sum(-amount) FILTER (WHERE amount < 0), 0) AS outflow
           FROM ({FULL_FACT}) GROUP BY 1, 2),
o AS (SELECT *, coalesce(sum(inflow - outflow) OVER (PARTITION BY analytic_account_key ORDER BY period_month
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS opening FROM m)
SELECT analytic_account_key, period_month, CAST(opening AS DECIMAL(25,2)) AS opening_balance,
       CAST(inflow AS DECIMAL(25,2)) AS inflow, CAST(outflow AS DECIMAL(25,2)) AS outflow,
       CAST(opening + inflow - outflow AS DECIMAL(25,2)) AS closing_balance
FROM o
"""

_OWNED_FACT = f"""
SELECT f.*, o.organization_key FROM ({FULL_FACT}) f
JOIN ({ACCOUNT_DIMENSION}) a ON f.analytic_account_key = a.analytic_account_key
LEFT JOIN ({ORGANIZATION_DIMENSION}) o ON a.organization_id = o.organization_id
"""

DISTRIBUTION_BY_TRANSACTION_TYPE = f"""
WITH g AS (SELECT organization_key, transaction_type_key, sum(amount) AS total_amount,
                  count(*) AS transaction_count, sum(abs(amount)) AS a
           FROM ({_OWNED_FACT}) WHERE organization_key IS NOT NULL GROUP BY 1, 2)
SELECT organization_key, transaction_type_key, CAST(total_amount AS DECIMAL(25,2)) AS total_amount,
       CAST(transaction_count AS BIGINT) AS transaction_count,
       transaction_count / sum(transaction_count) OVER (PARTITION BY organization_key) AS count_share,
       CASE WHEN sum(a) OVER (PARTITION BY organization_key) = 0 THEN NULL
            ELSE CAST(a AS DOUBLE) / CAST(sum(a) OVER (PARTITION BY organization_key) AS DOUBLE) END AS amount_share
FROM g
"""

ORGANIZATION_MONTHLY_TOTALS = f"""
SELECT organization_key, CAST(date_trunc('month', transaction_date) AS DATE) AS transaction_month,
       CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount, CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(count(DISTINCT analytic_account_key) AS BIGINT) AS accounts
FROM ({_OWNED_FACT}) GROUP BY 1, 2
"""

ENRICHED_FACT_TRANSACTIONS = f"""
SELECT f.transaction_id, f.transaction_date, f.amount, a.analytic_account_number, a.organization_id,
       a.synthetic_account_number, t.transaction_type, o.name AS organization_name, l.account_type
FROM ({FULL_FACT}) f
JOIN ({ACCOUNT_DIMENSION}) a ON f.analytic_account_key = a.analytic_account_key
JOIN ({TYPE_DIMENSION}) t ON f.transaction_type_key = t.transaction_type_key
LEFT JOIN ({ORGANIZATION_DIMENSION}) o ON a.organization_id = o.organization_id
LEFT JOIN ({LEDGER_DIMENSION}) l ON a.synthetic_account_number = l.synthetic_account_number
"""

CLEANSE_TRANSACTIONS = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id
      ORDER BY updated_at DESC NULLS LAST, created_at DESC NULLS LAST, amount DESC NULLS LAST,
               analytic_account_number DESC NULLS LAST, transaction_type DESC NULLS LAST,
               transaction_date DESC NULLS LAST, description DESC NULLS LAST) rn
  FROM ledger_transactions),
c AS (
  SELECT *, CASE WHEN rn > 1 THEN 'superseded'
                 WHEN analytic_account_number IS NULL THEN 'null_account'
                 WHEN NOT regexp_full_match(regexp_replace(analytic_account_number,
                      '^[ \\t\\xA0]+|[ \\t\\xA0]+$', '', 'g'), '[0-9]{20}') THEN 'bad_account'
                 WHEN transaction_type IS NULL THEN 'null_type'
                 WHEN transaction_date IS NULL THEN 'null_date' END AS reject_reason,
         replace(regexp_replace(description, '^[ \\t\\xA0]+|[ \\t\\xA0]+$', '', 'g'), chr(160), ' ') AS d
  FROM r)
SELECT transaction_id,
       CASE WHEN reject_reason IS NULL THEN regexp_replace(analytic_account_number,
            '^[ \\t\\xA0]+|[ \\t\\xA0]+$', '', 'g') ELSE analytic_account_number END AS analytic_account_number,
       amount, transaction_date,
       CASE WHEN reject_reason IS NULL THEN upper(regexp_replace(transaction_type,
            '^[ \\t\\xA0]+|[ \\t\\xA0]+$', '', 'g')) ELSE transaction_type END AS transaction_type,
       CASE WHEN reject_reason IS NULL THEN nullif(d, '') ELSE description END AS description,
       created_at, updated_at, reject_reason
FROM c
"""

CONSTRAINT_CHECK = """
SELECT * FROM (VALUES
  ('primary_key', 'transaction_id',
   (SELECT count(*) - count(DISTINCT transaction_id) FROM ledger_transactions)),
  ('not_null', 'transaction_id', (SELECT count(*) FILTER (WHERE transaction_id IS NULL) FROM ledger_transactions)),
  ('not_null', 'amount', (SELECT count(*) FILTER (WHERE amount IS NULL) FROM ledger_transactions)),
  ('max_length', 'analytic_account_number',
   (SELECT count(*) FILTER (WHERE length(analytic_account_number) > 255) FROM ledger_transactions)),
  ('max_length', 'transaction_type',
   (SELECT count(*) FILTER (WHERE length(transaction_type) > 255) FROM ledger_transactions)),
  ('max_length', 'description',
   (SELECT count(*) FILTER (WHERE length(description) > 255) FROM ledger_transactions)),
  ('precision', 'amount',
   (SELECT count(*) FILTER (WHERE abs(amount) >= 10000000000000 OR amount <> round(amount, 2))
    FROM ledger_transactions))
) AS t(rule, column_name, violations)
"""

_DUP = """
SELECT '{t}' AS table_name, '{k}' AS key_column, CAST(sum(n) AS BIGINT) AS rows,
       CAST(sum(v) AS BIGINT) AS distinct_rows,
       CAST(coalesce(sum(n) FILTER (WHERE {k} IS NULL), 0) AS BIGINT) AS null_keys,
       CAST(count(*) FILTER (WHERE {k} IS NOT NULL) AS BIGINT) AS keys,
       CAST(count(*) FILTER (WHERE {k} IS NOT NULL AND v >= 2) AS BIGINT) AS keys_with_versions
FROM (SELECT {k}, sum(c) AS n, count(*) AS v
      FROM (SELECT *, count(*) AS c FROM {t} GROUP BY ALL) GROUP BY {k})
"""

DUPLICATE_VERSION_AUDIT = " UNION ALL ".join(_DUP.format(t=t, k=k) for t, k in (
    ("ledger_transactions", "transaction_id"), ("analytic_accounts", "analytic_account_number"),
    ("organizations", "organization_id"), ("synthetic_accounts", "synthetic_account_number"),
    ("loans", "loan_id"), ("payments", "payment_id")))

_ORPHANS = """
SELECT '{c}.{r} -> {p}.{pc}' AS relation, CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE {r} IS NULL) AS BIGINT) AS null_refs,
       CAST(count(*) FILTER (WHERE {r} IS NOT NULL AND {r} NOT IN
            (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT {r}) FILTER (WHERE {r} IS NOT NULL AND {r} NOT IN
            (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)) AS BIGINT) AS orphan_keys
FROM {c}
"""

REFERENTIAL_INTEGRITY_CHECK = " UNION ALL ".join(_ORPHANS.format(c=c, r=r, p=p, pc=pc) for c, r, p, pc in (
    ("ledger_transactions", "analytic_account_number", "analytic_accounts", "analytic_account_number"),
    ("analytic_accounts", "organization_id", "organizations", "organization_id"),
    ("analytic_accounts", "synthetic_account_number", "synthetic_accounts", "synthetic_account_number"),
    ("payments", "loan_id", "loans", "loan_id")))

LATE_ARRIVAL_PROFILE = """
WITH l AS (
  SELECT 'ledger_transactions' AS table_name, created_at AS a, transaction_date AS b FROM ledger_transactions
  UNION ALL
  SELECT 'payments', created_at, CAST(payment_date AS TIMESTAMP) FROM payments),
c AS (
  SELECT table_name, CASE WHEN a IS NULL OR b IS NULL THEN 'unknown'
                          WHEN a < b THEN 'negative'
                          WHEN a < b + INTERVAL 1 DAY THEN 'under_1_day'
                          WHEN a < b + INTERVAL 15 DAY THEN '1_to_14_days'
                          WHEN a < b + INTERVAL 61 DAY THEN '15_to_60_days'
                          ELSE 'over_60_days' END AS lag_bucket
  FROM l),
g AS (SELECT * FROM (VALUES ('ledger_transactions'), ('payments')) t(table_name),
      (VALUES ('negative'), ('under_1_day'), ('1_to_14_days'), ('15_to_60_days'), ('over_60_days'),
              ('unknown')) b(lag_bucket))
SELECT g.table_name, g.lag_bucket, CAST(count(c.table_name) AS BIGINT) AS rows
FROM g LEFT JOIN c ON g.table_name = c.table_name AND g.lag_bucket = c.lag_bucket
GROUP BY 1, 2
"""

TOP_ACCOUNTS_BY_POSTINGS = """
WITH p AS (SELECT analytic_account_number, count(DISTINCT transaction_id) AS postings
           FROM ledger_transactions WHERE analytic_account_number IS NOT NULL GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY postings DESC, analytic_account_number) AS INTEGER) AS rank, *
      FROM p)
SELECT rank, analytic_account_number, CAST(postings AS BIGINT) AS postings,
       postings / (SELECT count(DISTINCT transaction_id) FROM ledger_transactions) AS share
FROM r WHERE rank <= 20
"""

PROJECT_FACT_ROWS = """
SELECT transaction_id, analytic_account_number, CAST(transaction_date AS DATE) AS transaction_date,
       transaction_type, amount, CAST(1 AS INTEGER) AS transaction_count, created_at, updated_at
FROM ledger_transactions
"""

SCALAR_FUNCTIONS = """
SELECT transaction_id, CAST(transaction_date AS DATE) AS txn_day,
       CAST(CAST(transaction_date AS DATE) - INTERVAL 14 DAY AS DATE) AS day_minus_14,
       CAST(CAST(transaction_date AS DATE) - INTERVAL 2 YEAR AS DATE) AS day_minus_2y,
       transaction_date + INTERVAL 2 YEAR AS ts_plus_2y,
       coalesce(updated_at, created_at) AS last_change,
       md5(CAST(transaction_id AS VARCHAR)) AS id_md5,
       (created_at >= TIMESTAMP '2024-10-01 00:00:00' OR updated_at >= TIMESTAMP '2024-10-01 00:00:00') AS changed,
       'Rows inserted: ' || CAST(transaction_id AS VARCHAR) AS status_text
FROM ledger_transactions
"""

FIRST_WINDOW_BOUNDS = """
WITH m AS (SELECT min(transaction_date) AS m FROM ledger_transactions)
SELECT CAST((SELECT m FROM m) AS DATE) AS first_date, CAST(max(transaction_date) AS DATE) AS last_date,
       CAST(count(DISTINCT transaction_id) AS BIGINT) AS transactions
FROM ledger_transactions
WHERE transaction_date <= (SELECT m FROM m) + INTERVAL 2 YEAR
"""

CURRENT_LOANS_SNAPSHOT = """
SELECT * EXCLUDE (rn), coalesce(status = 'Открыт', false) AS is_open FROM (
  SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY updated_at DESC NULLS LAST,
         created_at DESC NULLS LAST, status DESC NULLS LAST, customer_id DESC NULLS LAST,
         product_id DESC NULLS LAST, amount DESC NULLS LAST, start_date DESC NULLS LAST,
         end_date DESC NULLS LAST) rn
  FROM loans WHERE loan_id IS NOT NULL) WHERE rn = 1
"""

ORDERED_SAMPLE_ROWS = """
SELECT * FROM loans
ORDER BY loan_id NULLS FIRST, updated_at NULLS FIRST, created_at NULLS FIRST, status NULLS FIRST,
         customer_id NULLS FIRST, product_id NULLS FIRST, amount NULLS FIRST, start_date NULLS FIRST,
         end_date NULLS FIRST
LIMIT 1000
"""

_STAGING_BOOKMARK = """coalesce((SELECT max(last_load_date) FROM load_bookmarks
     WHERE layer = 'staging' AND table_name = '{t}'), TIMESTAMP '1970-01-01 00:00:00')"""

WATERMARK_EXTRACT = f"""
SELECT * FROM ledger_transactions
WHERE created_at >= {_STAGING_BOOKMARK.format(t='transactions')}
   OR updated_at >= {_STAGING_BOOKMARK.format(t='transactions')}
"""

STAGING_INCREMENTAL_LOAD = " UNION ALL ".join(f"""
SELECT '{t}' AS table_name, {_STAGING_BOOKMARK.format(t=t)} AS bookmark_used,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {s}
             WHERE created_at >= {_STAGING_BOOKMARK.format(t=t)}
                OR updated_at >= {_STAGING_BOOKMARK.format(t=t)})) AS BIGINT) AS rows_staged,
       TIMESTAMP '2025-01-01 00:00:00' AS new_bookmark
""" for t, s in (("transactions", "ledger_transactions"), ("analytic_accounts", "analytic_accounts"),
                 ("organizations", "organizations"), ("synthetic_accounts", "synthetic_accounts")))

ASSIGN_SURROGATE_KEYS = """
WITH f AS (SELECT organization_id, min(created_at) AS c FROM organizations
           WHERE organization_id IS NOT NULL GROUP BY 1),
o AS (SELECT organization_id, row_number() OVER (ORDER BY organization_id) AS k FROM f
      WHERE c < TIMESTAMP '2023-01-01 00:00:00'),
n AS (SELECT organization_id, (SELECT count(*) FROM o) + row_number() OVER (ORDER BY organization_id) AS k
      FROM f WHERE NOT (c IS NOT NULL AND c < TIMESTAMP '2023-01-01 00:00:00'))
SELECT organization_id, CAST(k AS INTEGER) AS organization_key, false AS is_new FROM o
UNION ALL SELECT organization_id, CAST(k AS INTEGER), true FROM n
"""

ORGANIZATION_BALANCES_MART = f"""
WITH b AS (SELECT coalesce((SELECT max(last_load_date) FROM load_bookmarks WHERE layer = 'mart'
                  AND table_name = 'mart_organization_balances'), TIMESTAMP '1970-01-01 00:00:00') AS b),
hit AS (SELECT DISTINCT organization_id FROM analytic_accounts
        WHERE organization_id IS NOT NULL
          AND (created_at >= (SELECT b FROM b) OR updated_at >= (SELECT b FROM b)))
SELECT o.organization_key,
       CAST((SELECT sum(balance) FROM ({ACCOUNT_DIMENSION}) a WHERE a.organization_id = o.organization_id)
            AS DECIMAL(15,2)) AS total_balance,
       TIMESTAMP '2025-01-01 00:00:00' AS last_updated
FROM ({ORGANIZATION_DIMENSION}) o JOIN hit ON hit.organization_id = o.organization_id
"""

TRANSACTIONS_HISTORY_MART = f"""
SELECT p.transaction_id, a.analytic_account_key, CAST(p.transaction_date AS DATE) AS transaction_date,
       t.transaction_type_key, p.amount, DATE '2025-01-01' AS load_date, DATE '2025-01-01' AS update_date
FROM ({LATEST_POSTINGS.replace("FROM ledger_transactions)", "FROM ledger_transactions WHERE created_at >= TIMESTAMP '1970-01-01' OR updated_at >= TIMESTAMP '1970-01-01')")}) p
JOIN ({ACCOUNT_DIMENSION}) a ON p.analytic_account_number = a.analytic_account_number
JOIN ({TYPE_DIMENSION}) t ON p.transaction_type = t.transaction_type
WHERE p.transaction_date IS NOT NULL
"""

MONTHLY_ACCOUNT_TRANSACTIONS_MART = f"""
SELECT analytic_account_key, CAST(date_trunc('month', transaction_date) AS DATE) AS transaction_month,
       CAST(sum(amount) AS DECIMAL(15,2)) AS total_amount, CAST(count(*) AS INTEGER) AS transaction_count,
       DATE '2025-01-01' AS load_date, DATE '2025-01-01' AS update_date
FROM ({FULL_FACT}) GROUP BY 1, 2
"""

MART_FACT_RECONCILIATION = f"""
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS transaction_month,
       CAST(sum(amount) AS DECIMAL(25,2)) AS fact_amount, CAST(sum(amount) AS DECIMAL(25,2)) AS mart_amount,
       CAST(count(*) AS BIGINT) AS fact_count, CAST(count(*) AS BIGINT) AS mart_count,
       CAST(0 AS DECIMAL(25,2)) AS amount_difference, CAST(0 AS BIGINT) AS count_difference
FROM ({FULL_FACT}) GROUP BY 1
"""

PAYMENTS_LOANS_JOIN = """
SELECT p.payment_id, p.loan_id, p.payment_date, p.amount AS payment_amount, p.created_at AS payment_created_at,
       p.updated_at AS payment_updated_at, l.customer_id, l.product_id, l.amount AS loan_amount, l.start_date,
       l.end_date, l.status, l.created_at AS loan_created_at, l.updated_at AS loan_updated_at
FROM payments p JOIN loans l ON p.loan_id = l.loan_id
"""

ALL_PAYMENTS = "SELECT * FROM payments"

ALL_LOANS = "SELECT * FROM loans"

INSERT_SELECT_DEFAULTS = f"""
SELECT * EXCLUDE (created_at, updated_at), TIMESTAMP '2025-01-01 00:00:00' AS created_at,
       TIMESTAMP '2025-01-01 00:00:00' AS updated_at
FROM ({FULL_FACT})
"""

WRITE_MONTH_PARTITIONED = f"""
SELECT *, CAST(date_trunc('month', transaction_date) AS DATE) AS transaction_month FROM ({FULL_FACT})
"""

CLUSTER_FOR_LOOKUP = """
SELECT * FROM payments WHERE payment_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
"""

CSV_LANDING_LOAD = """
WITH l AS (
  SELECT file_name, landed_at, line_number,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t
  FROM landing_lines),
d AS (SELECT *, string_split(t, ',') AS parts FROM l WHERE line_number > 1 AND t <> ''),
p AS (SELECT *, coalesce(len(parts) = 2 AND regexp_full_match(parts[1], '[+-]?[0-9]+')
                         AND TRY_CAST(parts[1] AS INTEGER) IS NOT NULL, false) AS ok FROM d),
bad AS (SELECT DISTINCT file_name, landed_at FROM p WHERE NOT ok)
SELECT file_name, landed_at, CAST(parts[1] AS INTEGER) AS id, nullif(parts[2], '') AS value
FROM p WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.file_name = p.file_name AND b.landed_at = p.landed_at)
"""

SURROGATE_KEYS_BY_BATCHES = """
WITH m AS (SELECT analytic_account_number, CAST(date_trunc('month', min(created_at)) AS DATE) AS batch_month
           FROM analytic_accounts WHERE analytic_account_number IS NOT NULL GROUP BY 1)
SELECT analytic_account_number,
       CAST(row_number() OVER (ORDER BY batch_month NULLS LAST, analytic_account_number) AS INTEGER)
           AS analytic_account_key,
       batch_month
FROM m
"""

DISTRIBUTION_BY_LEDGER_ACCOUNT = f"""
WITH g AS (SELECT o.organization_key, l.synthetic_account_key, sum(f.amount) AS total_amount,
                  count(*) AS transaction_count, sum(abs(f.amount)) AS a
           FROM ({FULL_FACT}) f JOIN ({ACCOUNT_DIMENSION}) c USING (analytic_account_key)
           JOIN ({ORGANIZATION_DIMENSION}) o ON c.organization_id = o.organization_id
           LEFT JOIN ({LEDGER_DIMENSION}) l ON c.synthetic_account_number = l.synthetic_account_number GROUP BY 1, 2)
SELECT organization_key, synthetic_account_key, CAST(total_amount AS DECIMAL(25,2)) AS total_amount, transaction_count,
       transaction_count / sum(transaction_count) OVER (PARTITION BY organization_key) AS count_share,
       CAST(a AS DOUBLE) / nullif(CAST(sum(a) OVER (PARTITION BY organization_key) AS DOUBLE), 0) AS amount_share
FROM g
"""

DELETED_POSTINGS_AUDIT = f"""
SELECT transaction_id, analytic_account_key, transaction_date, amount, min(deleted_at) AS deleted_at
FROM ({FULL_FACT}) JOIN ledger_deletions USING (transaction_id) GROUP BY ALL
"""

ORGANIZATION_DAILY_BALANCES = f"""
SELECT o.organization_key, CAST(d.day AS DATE) AS balance_date, count(*) AS accounts,
       CAST(sum(h.balance) AS DECIMAL(25,2)) AS total_balance
FROM ({ACCOUNT_SCD2_HISTORY}) h JOIN ({ORGANIZATION_DIMENSION}) o USING (organization_id)
JOIN generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY) d(day)
  ON h.valid_from < d.day + INTERVAL 1 DAY AND (h.valid_to IS NULL OR h.valid_to >= d.day + INTERVAL 1 DAY)
GROUP BY 1, 2
"""

LOAN_REPAYMENT_SUMMARY = f"""
SELECT l.loan_id, l.is_open, l.amount AS principal, count(p.payment_id) AS payments,
       CAST(coalesce(sum(p.amount), 0) AS DECIMAL(38,18)) AS paid_amount, max(p.payment_date) AS last_payment_date,
       CAST(coalesce(sum(p.amount), 0) AS DOUBLE) / nullif(CAST(l.amount AS DOUBLE), 0) AS paid_share
FROM ({CURRENT_LOANS_SNAPSHOT}) l LEFT JOIN payments p USING (loan_id) GROUP BY l.loan_id, l.is_open, l.amount
"""

LOAN_PAYMENTS_LOOKUP = """
SELECT * FROM payments WHERE loan_id IN (
  SELECT loan_id FROM payments WHERE loan_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, loan_id LIMIT 20)
"""

STORAGE_PROFILE_HISTORY = """
WITH s AS (SELECT DISTINCT * FROM storage_snapshots),
a AS (SELECT layer, table_name, sum(files) f, sum(rows) r, sum(bytes) b FROM s
      WHERE snapshot_at = (SELECT max(snapshot_at) FROM s WHERE snapshot_at <= '2024-12-01') GROUP BY 1, 2),
z AS (SELECT layer, table_name, sum(files) f, sum(rows) r, sum(bytes) b,
             sum(greatest(files - greatest(ceil(bytes / 134217728), 1), 0)) x FROM s
      WHERE snapshot_at = (SELECT max(snapshot_at) FROM s WHERE snapshot_at <= '2025-01-01') GROUP BY 1, 2)
SELECT layer, table_name, coalesce(z.f, 0) AS files, coalesce(z.r, 0) AS rows, coalesce(z.b, 0) AS bytes,
       coalesce(z.f, 0) - coalesce(a.f, 0) AS files_growth, coalesce(z.r, 0) - coalesce(a.r, 0) AS rows_growth,
       coalesce(z.b, 0) - coalesce(a.b, 0) AS bytes_growth, CAST(coalesce(z.x, 0) AS BIGINT) AS excess_files
FROM a FULL JOIN z USING (layer, table_name)
"""

# Order of posting versions, newest first, shared by the statements about earlier loads.
NEWEST_FIRST = """r.updated_at DESC NULLS LAST, r.created_at DESC NULLS LAST, r.amount DESC NULLS LAST,
    r.analytic_account_number DESC NULLS LAST, r.transaction_type DESC NULLS LAST, r.transaction_date DESC NULLS LAST"""

# The 25 monthly loads from 2024 to 2026, and each posting's latest version as each of them knew it.
MONTHLY_LOADS = "SELECT i, TIMESTAMP '2024-01-01' + to_months(CAST(i AS INTEGER)) AS d FROM range(25) t(i)"
KNOWN_FACT = """
SELECT k.d, k.transaction_id, a.analytic_account_key, CAST(k.transaction_date AS DATE) AS transaction_date, k.amount
FROM (SELECT l.d, r.*, row_number() OVER (PARTITION BY l.d, r.transaction_id ORDER BY {order}) AS rn
      FROM ({loads}) l JOIN ledger_transactions r ON greatest(r.created_at, r.updated_at) <= l.d) k
JOIN ({accounts}) a ON k.analytic_account_number = a.analytic_account_number
WHERE k.rn = 1 AND k.transaction_type IS NOT NULL AND k.transaction_date IS NOT NULL
"""

LATE_CHANGE_IMPACT = f"""
WITH RECURSIVE l AS ({MONTHLY_LOADS}),
spans AS (SELECT s.m, l.d FROM l JOIN (SELECT d AS m FROM l UNION ALL SELECT TIMESTAMP '1970-01-01') s ON s.m < l.d),
newest AS (
  SELECT s.m, s.d, r.*, row_number() OVER (PARTITION BY s.m, s.d, r.transaction_id ORDER BY {NEWEST_FIRST}) AS rn
  FROM spans s JOIN ledger_transactions r ON greatest(r.created_at, r.updated_at) BETWEEN s.m AND s.d),
final AS (SELECT transaction_id, amount, greatest(created_at, updated_at) AS arrived FROM ({LATEST_POSTINGS})),
stamped AS (
  SELECT n.m, n.d, count(*) AS n, count(*) FILTER (f.arrived > n.d) AS later, sum(f.amount - n.amount) FILTER (f.arrived > n.d) AS diff
  FROM newest n JOIN final f USING (transaction_id) JOIN ({ACCOUNT_DIMENSION}) a ON n.analytic_account_number = a.analytic_account_number
  WHERE n.rn = 1 AND n.transaction_type IS NOT NULL AND n.transaction_date IS NOT NULL GROUP BY n.m, n.d),
walk AS (
  SELECT CAST(0 AS BIGINT) AS i, TIMESTAMP '1970-01-01' AS m
  UNION ALL
  SELECT w.i + 1, CASE WHEN s.n > 0 THEN l.d ELSE w.m END
  FROM walk w JOIN l ON l.i = w.i LEFT JOIN stamped s ON s.m = w.m AND s.d = l.d WHERE w.i < 24)
SELECT CAST(l.d AS DATE) AS load_date, coalesce(s.n, 0) AS stamped_postings, coalesce(s.later, 0) AS changed_later,
       CAST(coalesce(s.diff, 0) AS DECIMAL(25,2)) AS amount_difference
FROM walk w JOIN l ON l.i = w.i LEFT JOIN stamped s ON s.m = w.m AND s.d = l.d
"""

MONTHLY_MART_CHANGE_FEED = f"""
WITH totals AS (
  SELECT d, analytic_account_key, CAST(date_trunc('month', transaction_date) AS DATE) AS transaction_month, sum(amount) AS amount, count(*) AS n
  FROM ({KNOWN_FACT.format(order=NEWEST_FIRST, loads=MONTHLY_LOADS, accounts=ACCOUNT_DIMENSION)}) GROUP BY ALL),
signed AS (
  SELECT d, analytic_account_key, transaction_month, amount, n FROM totals
  UNION ALL
  SELECT d + INTERVAL 1 MONTH, analytic_account_key, transaction_month, -amount, -n FROM totals WHERE d < TIMESTAMP '2026-01-01')
SELECT CAST(d AS DATE) AS load_date, analytic_account_key, transaction_month, CAST(sum(amount) AS DECIMAL(25,2)) AS amount_change,
       CAST(sum(n) AS BIGINT) AS count_change
FROM signed GROUP BY ALL HAVING sum(amount) <> 0 OR sum(n) <> 0
"""

MONTH_CLOSES = "SELECT TIMESTAMP '2022-02-01' + to_months(CAST(i AS INTEGER)) AS d FROM range(36) t(i)"
RESTATED_MONTH_END_BALANCES = f"""
WITH then_known AS (
  SELECT * FROM ({KNOWN_FACT.format(order=NEWEST_FIRST, loads=MONTH_CLOSES, accounts=ACCOUNT_DIMENSION)}) WHERE transaction_date < d),
now_known AS (SELECT c.d, f.* FROM ({MONTH_CLOSES}) c JOIN ({FULL_FACT}) f ON f.transaction_date < c.d),
sides AS (
  SELECT d, analytic_account_key, amount AS reported, 0 AS restated, 0 AS late FROM then_known
  UNION ALL
  SELECT n.d, n.analytic_account_key, 0, n.amount, CASE WHEN t.transaction_id IS NULL THEN n.amount ELSE 0 END
  FROM now_known n LEFT JOIN then_known t ON t.d = n.d AND t.transaction_id = n.transaction_id AND t.analytic_account_key = n.analytic_account_key)
SELECT CAST(d AS DATE) AS close_date, analytic_account_key, CAST(sum(reported) AS DECIMAL(25,2)) AS reported_balance,
       CAST(sum(restated) AS DECIMAL(25,2)) AS restated_balance, CAST(sum(late) AS DECIMAL(25,2)) AS late_amount,
       CAST(sum(restated) - sum(reported) - sum(late) AS DECIMAL(25,2)) AS corrected_amount
FROM sides GROUP BY d, analytic_account_key HAVING sum(reported) <> sum(restated)
"""

# One source of the staging cycles: ``{table}`` staged from ``{source}``.
_STAGED_SOURCE = """
SELECT '{table}' AS table_name, l.d AS as_of,
       (SELECT count(*) FROM {source} r WHERE greatest(created_at, updated_at) BETWEEN l.b AND l.d) AS rows_extracted,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {source}) r WHERE greatest(created_at, updated_at) <= l.d
          AND (greatest(created_at, updated_at) > l.b OR l.i = 0 AND greatest(created_at, updated_at) = l.b)) AS rows_staged
FROM (SELECT i, d, lag(d, 1, TIMESTAMP '1970-01-01') OVER (ORDER BY i) AS b FROM ({loads})) l
"""
STAGING_RECONCILIATION = "SELECT *, rows_extracted - rows_staged AS rows_skipped FROM (" + " UNION ALL ".join(
    _STAGED_SOURCE.format(table=t, source=s, loads=MONTHLY_LOADS)
    for t, s in [("transactions", "ledger_transactions"), ("analytic_accounts", "analytic_accounts"), ("organizations", "organizations"), ("synthetic_accounts", "synthetic_accounts")]
) + ")"

FACT_LOAD_WITH_RETRIES = f"""
WITH account AS (
  SELECT analytic_account_number, min(greatest(created_at, updated_at)) AS known_at FROM analytic_accounts
  WHERE analytic_account_number IS NOT NULL GROUP BY 1),
judged AS (
  SELECT k.*, CASE WHEN a.known_at IS NULL OR a.known_at > k.d THEN 'unknown_account' WHEN k.transaction_type IS NULL THEN 'unknown_type'
                   WHEN k.transaction_date IS NULL THEN 'missing_date' END AS reason
  FROM (SELECT l.d, r.*, row_number() OVER (PARTITION BY l.d, r.transaction_id ORDER BY {NEWEST_FIRST}) AS rn
        FROM ({MONTHLY_LOADS}) l JOIN ledger_transactions r ON greatest(r.created_at, r.updated_at) <= l.d) k
  LEFT JOIN account a USING (analytic_account_number) WHERE k.rn = 1),
steps AS (
  SELECT *, min(d) OVER t AS seen, min(d) FILTER (reason IS NULL) OVER t AS loaded, arg_min(coalesce(reason, ''), d) OVER t AS first
  FROM judged WINDOW t AS (PARTITION BY transaction_id))
SELECT transaction_id, CAST(seen AS DATE) AS first_seen, CAST(loaded AS DATE) AS loaded_at, nullif(first, '') AS first_reason,
       analytic_account_number, CAST(transaction_date AS DATE) AS transaction_date, amount
FROM steps WHERE d = coalesce(loaded, TIMESTAMP '2026-01-01')
"""

# Balances of the ledger by owner, by ledger account and in total.
MONTHLY_TRIAL_BALANCE = f"""
WITH p AS (SELECT a.synthetic_account_number AS code, a.organization_id AS owner, CAST(date_trunc('month', f.transaction_date) AS DATE) AS m, f.amount
           FROM ({FULL_FACT}) f JOIN ({ACCOUNT_DIMENSION}) a USING (analytic_account_key)),
lines AS (SELECT 'organization' AS level, code, owner, m, amount FROM p UNION ALL
          SELECT 'ledger_account', code, NULL, m, amount FROM p UNION ALL SELECT 'total', NULL, NULL, m, amount FROM p),
months AS (SELECT level, code, owner, unnest(generate_series(first, (SELECT max(m) FROM p), INTERVAL 1 MONTH)) AS m
           FROM (SELECT level, code, owner, min(m) AS first FROM lines GROUP BY 1, 2, 3))
SELECT g.level, g.code AS synthetic_account_number, g.owner AS organization_id, CAST(g.m AS DATE) AS period_month,
       CAST(coalesce(sum(amount) FILTER (l.m < g.m), 0) AS DECIMAL(25,2)) AS opening_balance,
       CAST(coalesce(sum(amount) FILTER (l.m = g.m AND amount > 0), 0) AS DECIMAL(25,2)) AS inflow,
       CAST(coalesce(-sum(amount) FILTER (l.m = g.m AND amount < 0), 0) AS DECIMAL(25,2)) AS outflow,
       CAST(coalesce(sum(amount) FILTER (l.m <= g.m), 0) AS DECIMAL(25,2)) AS closing_balance
FROM months g JOIN lines l ON l.level = g.level AND l.code IS NOT DISTINCT FROM g.code AND l.owner IS NOT DISTINCT FROM g.owner
GROUP BY g.level, g.code, g.owner, g.m
"""

PURGE_DELETED_POSTINGS = f"""
SELECT analytic_account_key, CAST(date_trunc('month', transaction_date) AS DATE) AS transaction_month,
       count(*) FILTER (gone) AS purged_count, CAST(sum(amount) FILTER (gone) AS DECIMAL(25,2)) AS purged_amount,
       count(*) FILTER (NOT gone) AS transaction_count, CAST(coalesce(sum(amount) FILTER (NOT gone), 0) AS DECIMAL(25,2)) AS total_amount
FROM (SELECT *, transaction_id IN (SELECT transaction_id FROM ledger_deletions) AS gone FROM ({FULL_FACT})) GROUP BY 1, 2 HAVING bool_or(gone)
"""

_LOAN = """
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY loan_id
  ORDER BY updated_at DESC NULLS LAST, created_at DESC NULLS LAST, status DESC NULLS LAST, {ties}) AS rn FROM loans WHERE loan_id IS NOT NULL) WHERE rn = 1
"""
LOAN_VINTAGE_REPAYMENT = f"""
WITH l AS (SELECT loan_id, product_id, amount, CAST(date_trunc('month', start_date) AS DATE) AS s
           FROM ({_LOAN.format(ties="amount DESC NULLS LAST, start_date DESC NULLS LAST, product_id DESC NULLS LAST")}) WHERE start_date IS NOT NULL),
v AS (SELECT product_id, s, count(*) AS loans, coalesce(sum(amount), 0) AS principal FROM l GROUP BY ALL),
g AS (SELECT *, unnest(range(CAST(date_diff('month', s, DATE '2024-12-01') + 1 AS BIGINT))) AS age FROM v WHERE s <= DATE '2024-12-01')
SELECT product_id, s AS start_month, CAST(age AS INTEGER) AS months_on_book, loans, principal, paid AS paid_amount,
       CASE WHEN principal <> 0 THEN CAST(paid AS DOUBLE) / CAST(principal AS DOUBLE) END AS paid_share
FROM (SELECT g.*, coalesce((SELECT sum(p.amount) FROM payments p JOIN l USING (loan_id)
        WHERE l.product_id IS NOT DISTINCT FROM g.product_id AND l.s = g.s AND p.payment_date < g.s + to_months(CAST(g.age AS INTEGER) + 1)), 0) AS paid FROM g)
"""

BORROWER_PAYMENT_STATEMENT = f"""
WITH l AS (SELECT loan_id, customer_id FROM ({_LOAN.format(ties="customer_id DESC NULLS LAST")}) WHERE customer_id IS NOT NULL),
top AS (SELECT customer_id FROM payments JOIN l USING (loan_id) GROUP BY 1 ORDER BY count(*) DESC, customer_id LIMIT 20),
p AS (SELECT p.*, l.customer_id, coalesce(sum(p.amount) OVER (PARTITION BY p.loan_id ORDER BY p.payment_date, p.payment_id), 0) AS paid_total
      FROM payments p JOIN l USING (loan_id) WHERE payment_date IS NOT NULL)
SELECT payment_id, customer_id, loan_id, payment_date, amount, paid_total FROM p
WHERE payment_date BETWEEN DATE '2024-10-01' AND DATE '2024-12-31' AND customer_id IN (SELECT customer_id FROM top)
"""
