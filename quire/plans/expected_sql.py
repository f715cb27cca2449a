"""The reports as plain SQL over the raw tables, for checking the Spark jobs in another engine.

Each constant is one self-contained query (DuckDB dialect) over views named like the tables
of the export folder: ``shop_users``, ``shop_books``, ``shop_transactions``,
``schema_baselines`` and ``warehouse_*``. They restate the rules in the simplest form,
single-window forward fill and global numbering included, and are only fit for small data.
"""

# Shared steps ---------------------------------------------------------------------------

_USERS_CLEAN = """
users_clean AS (
  SELECT id, name, email, location,
    CAST(CASE WHEN signup_date = '2024-13-45' THEN '2024-12-30' ELSE signup_date END AS DATE) AS signup_date,
    CASE WHEN social_security_number = '123-45-INVALID' THEN CAST(0 AS BIGINT)
         ELSE CAST(replace(social_security_number, '-', '') AS BIGINT) END AS social_security_number,
    file_row
  FROM shop_users WHERE contains(email, '@')
)"""

_TYPED = r"""
stripped AS (
  SELECT *, NULLIF(regexp_replace("timestamp", '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g'), '') AS ts_text
  FROM shop_transactions
),
typed AS (
  SELECT transaction_id,
    CAST(regexp_replace(user_id, 'USER_', '') AS BIGINT) AS user_id,
    COALESCE(CAST(trunc(CAST(NULLIF(CAST(book_id AS VARCHAR), '') AS DECIMAL(38,18))) AS BIGINT), 0) AS book_id,
    amount,
    CASE WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(ts_text, '%Y-%m-%d %H:%M:%S') END AS "timestamp",
    file_row
  FROM stripped
)"""

_FILLED = """
filled AS (
  SELECT transaction_id, user_id, book_id, amount,
    COALESCE("timestamp", last_value("timestamp" IGNORE NULLS) OVER (ORDER BY file_row ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS "timestamp",
    "timestamp" IS NULL AND COALESCE("timestamp", last_value("timestamp" IGNORE NULLS) OVER (ORDER BY file_row ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) IS NOT NULL AS filled,
    file_row
  FROM typed
)"""

_SALES = """
sales AS (
  SELECT transaction_id, user_id, book_id, amount, "timestamp", file_row FROM filled
  WHERE amount > 1e-9 AND book_id <> 0 AND user_id IN (SELECT id FROM users_clean)
)"""

_DAILY = """
daily AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key,
    sum(amount) AS revenue, count(*) AS num_transactions, count(DISTINCT user_id) AS active_users, d AS "date"
  FROM (SELECT *, CAST("timestamp" AS DATE) AS d FROM sales) GROUP BY d
)"""

_BOOKS = """
book_summary AS (
  SELECT book_id, sum(amount) AS revenue, count(*) AS num_sales, count(DISTINCT user_id) AS unique_buyers
  FROM sales GROUP BY book_id
)"""

_DIMS = """
dim_user AS (
  SELECT row_number() OVER (ORDER BY id) AS user_sk, id AS user_id, name, email, location, signup_date
  FROM (SELECT * FROM users_clean QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_row DESC) = 1)
),
dim_book AS (
  SELECT row_number() OVER (ORDER BY book_id) AS book_sk, book_id, title, author, category, base_price
  FROM (SELECT * FROM shop_books QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY file_row DESC) = 1)
),
dim_date AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_sk, d AS "date",
    CAST(year(d) AS INTEGER) AS "year", CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS "month",
    CAST(weekofyear(d) AS INTEGER) AS week, CAST(isodow(d) AS INTEGER) AS day_of_week
  FROM (SELECT DISTINCT CAST("timestamp" AS DATE) AS d FROM sales)
),
fact AS (
  SELECT transaction_id, user_sk, book_sk, date_sk, amount FROM (
    SELECT s.transaction_id, u.user_sk, b.book_sk, dd.date_sk, s.amount, s.file_row
    FROM sales s JOIN dim_user u ON s.user_id = u.user_id JOIN dim_book b ON s.book_id = b.book_id
    JOIN dim_date dd ON CAST(s."timestamp" AS DATE) = dd."date"
    QUALIFY row_number() OVER (PARTITION BY s.transaction_id ORDER BY s.file_row DESC) = 1)
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


_BASE = _with(_USERS_CLEAN, _TYPED, _FILLED, _SALES)
_STAR = _with(_USERS_CLEAN, _TYPED, _FILLED, _SALES, _DAILY, _BOOKS, _DIMS)

# Cleaning -------------------------------------------------------------------------------

CLEAN_USERS_SQL = _with(_USERS_CLEAN) + "SELECT * FROM users_clean"

REJECTED_USERS_SQL = """
SELECT id, email, CASE WHEN email IS NULL THEN 'no_email' ELSE 'bad_email' END AS reason, file_row
FROM shop_users WHERE email IS NULL OR NOT contains(email, '@')"""

LATEST_USER_ROWS_SQL = """
SELECT * FROM shop_users QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_row DESC) = 1"""

CLEAN_BOOKS_SQL = "SELECT * FROM shop_books"

TYPED_TRANSACTIONS_SQL = _with(_TYPED) + "SELECT * FROM typed"

FORWARD_FILL_TIMESTAMPS_SQL = _with(_TYPED, _FILLED) + 'SELECT file_row, transaction_id, "timestamp", filled FROM filled'

CLEAN_TRANSACTIONS_SQL = _BASE + "SELECT * FROM sales"

REJECTED_TRANSACTIONS_SQL = _with(_USERS_CLEAN, _TYPED, _FILLED) + """
SELECT file_row, transaction_id, "timestamp", reason FROM (
  SELECT *, CASE WHEN amount IS NULL OR NOT amount > 1e-9 THEN 'amount'
                 WHEN book_id = 0 THEN 'book'
                 WHEN user_id IS NULL OR user_id NOT IN (SELECT id FROM users_clean) THEN 'user' END AS reason
  FROM filled) WHERE reason IS NOT NULL"""

REPEATED_TRANSACTIONS_SQL = """
SELECT transaction_id, count(*) AS copies,
  count(DISTINCT (COALESCE(user_id, '<null>'), user_id IS NULL, COALESCE(book_id, '<null>'), book_id IS NULL,
                  COALESCE(CAST(amount AS VARCHAR), '<null>'), amount IS NULL, COALESCE("timestamp", '<null>'), "timestamp" IS NULL)) AS versions,
  max(file_row) AS last_file_row
FROM shop_transactions GROUP BY transaction_id HAVING count(*) > 1"""

LATEST_TRANSACTION_ROWS_SQL = _BASE + """
SELECT * FROM sales QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY file_row DESC) = 1"""

# Summaries ------------------------------------------------------------------------------

DAILY_SALES_SQL = _with(_USERS_CLEAN, _TYPED, _FILLED, _SALES, _DAILY) + "SELECT * FROM daily"

BOOK_SALES_SQL = _with(_USERS_CLEAN, _TYPED, _FILLED, _SALES, _BOOKS) + "SELECT * FROM book_summary"

REVENUE_RECONCILIATION_SQL = _STAR + """
SELECT 'clean_transactions' AS source, sum(amount) AS revenue, count(*) AS lines FROM sales
UNION ALL SELECT 'daily_sales', sum(revenue), CAST(sum(num_transactions) AS BIGINT) FROM daily
UNION ALL SELECT 'book_sales', sum(revenue), CAST(sum(num_sales) AS BIGINT) FROM book_summary
UNION ALL SELECT 'fact_transactions', sum(amount), count(*) FROM fact"""

LOAD_METRICS_SQL = _STAR + """
, counts AS (
  SELECT 'users_clean' AS "table", count(*) AS rows FROM users_clean
  UNION ALL SELECT 'books_clean', count(*) FROM shop_books
  UNION ALL SELECT 'transactions_clean', count(*) FROM sales
  UNION ALL SELECT 'daily_sales', count(*) FROM daily
  UNION ALL SELECT 'top_book', count(*) FROM book_summary)
SELECT "table", rows, (SELECT sum(rows) FROM counts) = 0 AS all_empty FROM counts
UNION ALL SELECT 'total', CAST(sum(rows) AS BIGINT), sum(rows) = 0 FROM counts"""

# Star schema ----------------------------------------------------------------------------

DIM_USER_SQL = _STAR + "SELECT * FROM dim_user"
DIM_BOOK_SQL = _STAR + "SELECT * FROM dim_book"
DIM_DATE_SQL = _STAR + "SELECT * FROM dim_date"
FACT_TRANSACTIONS_SQL = _STAR + "SELECT * FROM fact"

STAR_PURCHASES_SQL = _STAR + """
SELECT f.transaction_id, u.user_id, b.book_id, d."date", f.amount
FROM fact f JOIN dim_user u USING (user_sk) JOIN dim_book b USING (book_sk) JOIN dim_date d USING (date_sk)"""

UNLOADABLE_TRANSACTIONS_SQL = _STAR + """
, flagged AS (
  SELECT s.*, s.book_id IN (SELECT book_id FROM dim_book) AS catalogued FROM sales s),
kept AS (
  SELECT max(file_row) AS file_row FROM flagged WHERE "timestamp" IS NOT NULL AND catalogued GROUP BY transaction_id)
SELECT file_row, transaction_id, book_id, amount,
  CASE WHEN "timestamp" IS NULL THEN 'no_time' WHEN NOT catalogued THEN 'unknown_book' ELSE 'superseded' END AS reason
FROM flagged WHERE file_row NOT IN (SELECT file_row FROM kept)"""

DAILY_SALES_WITH_DATE_SQL = _STAR + """
SELECT s.date_key, d."date", d."year", d.quarter, d."month", d.week, d.day_of_week, s.revenue, s.num_transactions, s.active_users
FROM daily s JOIN dim_date d ON s.date_key = d.date_sk"""

BOOK_SALES_WITH_BOOK_SQL = _STAR + """
SELECT s.book_id, b.book_sk, b.title, b.author, b.category, b.base_price, s.revenue, s.num_sales, s.unique_buyers
FROM book_summary s JOIN dim_book b ON s.book_id = b.book_id"""

MONTHLY_SALES_SQL = _STAR + """
SELECT d."year", d."month", sum(f.amount) AS revenue, count(*) AS transactions, count(DISTINCT f.user_sk) AS active_users
FROM fact f JOIN dim_date d USING (date_sk) GROUP BY d."year", d."month" """

CATEGORY_SALES_SQL = _STAR + r"""
, sold AS (
  SELECT lower(regexp_replace(b.category, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g')) AS category,
    d."year" AS y, d.quarter AS q, d."month" AS m, f.amount, f.user_sk
  FROM fact f JOIN dim_book b USING (book_sk) JOIN dim_date d USING (date_sk))
SELECT CASE GROUPING(category, y, q, m) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' WHEN 7 THEN 'category' ELSE 'total' END AS level,
  category, y AS "year", q AS quarter, m AS "month", sum(amount) AS revenue, count(*) AS num_sales, count(DISTINCT user_sk) AS unique_buyers
FROM sold GROUP BY ROLLUP (category, y, q, m)"""

CUSTOMER_RETENTION_SQL = _STAR + """
, bought AS (
  SELECT f.user_sk, f.amount, CAST(date_trunc('month', d."date") AS DATE) AS bought_month,
    min(CAST(date_trunc('month', d."date") AS DATE)) OVER (PARTITION BY f.user_sk) AS cohort_month
  FROM fact f JOIN dim_date d USING (date_sk)),
sizes AS (SELECT cohort_month, count(DISTINCT user_sk) AS cohort_size FROM bought GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, bought_month) AS INTEGER) AS months_since,
  count(DISTINCT user_sk) AS customers, cohort_size, sum(amount) AS revenue
FROM bought JOIN sizes USING (cohort_month) GROUP BY cohort_month, bought_month, cohort_size"""

# Requests -------------------------------------------------------------------------------

SALES_ON_DATE_FLAT_SQL = _with(_USERS_CLEAN, _TYPED, _FILLED, _SALES, _DAILY) + """
SELECT date_key, strftime("date", '%Y-%m-%d') AS "date", revenue, num_transactions, active_users
FROM daily WHERE "date" = DATE '2024-11-29'"""

SALES_ON_DATE_STAR_SQL = _STAR + """
SELECT s.date_key, strftime(d."date", '%Y-%m-%d') AS "date", CAST(CAST(s.revenue AS DECIMAL(14,2)) AS DOUBLE) AS revenue,
  s.num_transactions, s.active_users
FROM daily s JOIN dim_date d ON s.date_key = d.date_sk WHERE d."date" = DATE '2024-11-29'"""

TOP_BOOKS_FLAT_SQL = _with(_USERS_CLEAN, _TYPED, _FILLED, _SALES, _BOOKS) + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, num_sales DESC, book_id) AS INTEGER) AS position,
  book_id, revenue, num_sales, unique_buyers
FROM book_summary ORDER BY position LIMIT 10"""

TOP_BOOKS_STAR_SQL = _STAR + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, num_sales DESC, book_id) AS INTEGER) AS position,
  book_id, revenue, num_sales, unique_buyers
FROM (SELECT book_id, CAST(CAST(revenue AS DECIMAL(14,2)) AS DOUBLE) AS revenue, num_sales, unique_buyers
      FROM book_summary WHERE book_id IN (SELECT book_id FROM dim_book))
ORDER BY position LIMIT 10"""

USER_PURCHASES_FLAT_SQL = _BASE + """
SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC NULLS FIRST, transaction_id DESC, file_row DESC) AS INTEGER) AS position,
  transaction_id, book_id, amount, strftime("timestamp", '%Y-%m-%d %H:%M:%S') AS "timestamp"
FROM sales WHERE user_id = 5000000000 ORDER BY position LIMIT 100"""

USER_PURCHASES_STAR_SQL = _STAR + """
SELECT CAST(row_number() OVER (ORDER BY f.transaction_id DESC) AS INTEGER) AS position,
  f.transaction_id, b.book_id, CAST(CAST(f.amount AS DECIMAL(12,2)) AS DOUBLE) AS amount,
  strftime(d."date", '%Y-%m-%d') || 'T00:00:00Z' AS "timestamp"
FROM fact f JOIN dim_user u USING (user_sk) JOIN dim_book b USING (book_sk) JOIN dim_date d USING (date_sk)
WHERE u.user_id = 5000000000 ORDER BY position LIMIT 100"""

SALES_TREND_SQL = _with(_USERS_CLEAN, _TYPED, _FILLED, _SALES, _DAILY) + """
SELECT CAST(row_number() OVER (ORDER BY "date" DESC) AS INTEGER) AS position, "date", revenue, num_transactions, active_users
FROM daily WHERE "date" IS NOT NULL AND "date" <= DATE '2025-12-31' ORDER BY position LIMIT 365"""

# Merges ---------------------------------------------------------------------------------

_USER_SOURCE = """
user_source AS (
  SELECT id, name, email, location, signup_date, social_security_number FROM users_clean
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_row DESC) = 1)"""

UPSERT_USERS_SQL = _with(_USERS_CLEAN, _USER_SOURCE) + """
SELECT * FROM user_source
UNION ALL SELECT * FROM warehouse_users WHERE id NOT IN (SELECT id FROM user_source)"""

_BOOK_SOURCE = """
book_source AS (
  SELECT book_id, title, category, CAST(base_price AS DECIMAL(12,2)) AS base_price, author, isbn,
    CAST(publication_year AS INTEGER) AS publication_year, CAST(pages AS INTEGER) AS pages, publisher
  FROM shop_books QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY file_row DESC) = 1)"""

UPSERT_BOOKS_SQL = _with(_BOOK_SOURCE) + """
SELECT * FROM book_source
UNION ALL SELECT * FROM warehouse_books WHERE book_id NOT IN (SELECT book_id FROM book_source)"""

UPSERT_BOOK_PRICES_SQL = _with(_BOOK_SOURCE) + """
SELECT w.book_id, w.title, w.category, s.base_price, w.author, w.isbn, w.publication_year, w.pages, w.publisher
FROM warehouse_books w JOIN book_source s USING (book_id)
UNION ALL SELECT * FROM warehouse_books WHERE book_id NOT IN (SELECT book_id FROM book_source)
UNION ALL SELECT * FROM book_source WHERE book_id NOT IN (SELECT book_id FROM warehouse_books)"""

_TX_SOURCE = """
tx_source AS (
  SELECT transaction_id, user_id, book_id, CAST(amount AS DECIMAL(12,2)) AS amount,
    CAST("timestamp" AS TIMESTAMPTZ) AS "timestamp"
  FROM sales QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY file_row DESC) = 1)"""

UPSERT_TRANSACTIONS_SQL = _with(_USERS_CLEAN, _TYPED, _FILLED, _SALES, _TX_SOURCE) + """
SELECT * FROM tx_source
UNION ALL SELECT * FROM warehouse_transactions WHERE transaction_id NOT IN (SELECT transaction_id FROM tx_source)"""

INSERT_NEW_TRANSACTIONS_SQL = _with(_USERS_CLEAN, _TYPED, _FILLED, _SALES, _TX_SOURCE) + """
SELECT * FROM warehouse_transactions
UNION ALL SELECT * FROM tx_source WHERE transaction_id NOT IN (SELECT transaction_id FROM warehouse_transactions)"""

CONFORM_TO_WAREHOUSE_TYPES_SQL = _BASE + """
SELECT transaction_id, user_id, book_id, CAST(amount AS DECIMAL(12,2)) AS amount, CAST("timestamp" AS TIMESTAMPTZ) AS "timestamp", file_row
FROM sales"""



def _changes(table: str, key: str, after: str, before: str, columns: list[str]) -> str:
    """Rows of ``after`` that ``before`` lacks or holds otherwise."""
    differs = ", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c.strip(chr(34))}' END" for c in columns)
    return f"""
SELECT '{table}' AS "table", a.{key} AS id, CASE WHEN b.{key} IS NULL THEN 'insert' ELSE 'update' END AS change,
  CASE WHEN b.{key} IS NULL THEN CAST([] AS VARCHAR[]) ELSE list_filter([{differs}], lambda x: x IS NOT NULL) END AS "columns"
FROM ({after}) a LEFT JOIN {before} b ON a.{key} = b.{key}
WHERE b.{key} IS NULL OR len(list_filter([{differs}], lambda x: x IS NOT NULL)) > 0"""


MERGE_CHANGES_SQL = " UNION ALL ".join(
    [
        _changes("oltp.users", "id", UPSERT_USERS_SQL, "warehouse_users", ["email", "location", "name", "signup_date", "social_security_number"]),
        _changes(
            "oltp.books", "book_id", UPSERT_BOOKS_SQL, "warehouse_books",
            ["author", "base_price", "category", "isbn", "pages", "publication_year", "publisher", "title"],
        ),
        _changes("oltp.transactions", "transaction_id", UPSERT_TRANSACTIONS_SQL, "warehouse_transactions", ["amount", "book_id", '"timestamp"', "user_id"]),
    ]
)

ROWS_SET_ASIDE_SQL = _BASE.rstrip() + """,
users_judged AS (SELECT id, file_row, CASE WHEN name IS NULL THEN 'not_null' END AS reason FROM users_clean),
isbns AS (
  SELECT isbn FROM (SELECT isbn, book_id FROM shop_books UNION ALL SELECT isbn, book_id FROM warehouse_books)
  GROUP BY isbn HAVING isbn IS NOT NULL AND count(DISTINCT book_id) > 1),
books_judged AS (
  SELECT book_id, file_row, CASE WHEN title IS NULL THEN 'not_null'
    WHEN CAST(base_price AS DECIMAL(12,2)) < 0 OR pages < 0 THEN 'range' WHEN isbn IN (SELECT isbn FROM isbns) THEN 'unique' END AS reason
  FROM shop_books),
sales_judged AS (
  SELECT file_row, CASE WHEN "timestamp" IS NULL OR isnan(amount) THEN 'not_null'
    WHEN user_id NOT IN (SELECT id FROM users_judged WHERE reason IS NULL)
      OR book_id NOT IN (SELECT book_id FROM books_judged WHERE reason IS NULL) THEN 'foreign_key' END AS reason
  FROM sales)
SELECT 'users' AS dataset, file_row, reason FROM users_judged WHERE reason IS NOT NULL
UNION ALL SELECT 'books', file_row, reason FROM books_judged WHERE reason IS NOT NULL
UNION ALL SELECT 'transactions', file_row, reason FROM sales_judged WHERE reason IS NOT NULL"""

BY_QUERY = {
    "clean_users": CLEAN_USERS_SQL,
    "rejected_users": REJECTED_USERS_SQL,
    "latest_user_rows": LATEST_USER_ROWS_SQL,
    "clean_books": CLEAN_BOOKS_SQL,
    "typed_transactions": TYPED_TRANSACTIONS_SQL,
    "forward_fill_timestamps": FORWARD_FILL_TIMESTAMPS_SQL,
    "clean_transactions": CLEAN_TRANSACTIONS_SQL,
    "rejected_transactions": REJECTED_TRANSACTIONS_SQL,
    "repeated_transactions": REPEATED_TRANSACTIONS_SQL,
    "latest_transaction_rows": LATEST_TRANSACTION_ROWS_SQL,
    "conform_to_warehouse_types": CONFORM_TO_WAREHOUSE_TYPES_SQL,
    "daily_sales": DAILY_SALES_SQL,
    "book_sales": BOOK_SALES_SQL,
    "revenue_reconciliation": REVENUE_RECONCILIATION_SQL,
    "load_metrics": LOAD_METRICS_SQL,
    "dim_user": DIM_USER_SQL,
    "dim_book": DIM_BOOK_SQL,
    "dim_date": DIM_DATE_SQL,
    "fact_transactions": FACT_TRANSACTIONS_SQL,
    "star_purchases": STAR_PURCHASES_SQL,
    "unloadable_transactions": UNLOADABLE_TRANSACTIONS_SQL,
    "daily_sales_with_date": DAILY_SALES_WITH_DATE_SQL,
    "book_sales_with_book": BOOK_SALES_WITH_BOOK_SQL,
    "monthly_sales": MONTHLY_SALES_SQL,
    "category_sales": CATEGORY_SALES_SQL,
    "customer_retention": CUSTOMER_RETENTION_SQL,
    "sales_on_date_flat": SALES_ON_DATE_FLAT_SQL,
    "sales_on_date_star": SALES_ON_DATE_STAR_SQL,
    "top_books_flat": TOP_BOOKS_FLAT_SQL,
    "top_books_star": TOP_BOOKS_STAR_SQL,
    "user_purchases_flat": USER_PURCHASES_FLAT_SQL,
    "user_purchases_star": USER_PURCHASES_STAR_SQL,
    "sales_trend": SALES_TREND_SQL,
    "upsert_users": UPSERT_USERS_SQL,
    "upsert_books": UPSERT_BOOKS_SQL,
    "upsert_book_prices": UPSERT_BOOK_PRICES_SQL,
    "upsert_transactions": UPSERT_TRANSACTIONS_SQL,
    "insert_new_transactions": INSERT_NEW_TRANSACTIONS_SQL,
    "merge_changes": MERGE_CHANGES_SQL,
    "quarantined_load": ROWS_SET_ASIDE_SQL,
    # A stream's final state equals the batch report over the whole export.
    "streaming_clean_transactions": CLEAN_TRANSACTIONS_SQL,
    "streaming_daily_sales": DAILY_SALES_SQL,
    "streaming_book_sales": BOOK_SALES_SQL,
    "streaming_upsert_transactions": UPSERT_TRANSACTIONS_SQL,
}
