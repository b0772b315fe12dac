"""DuckDB statements that state what the CSV drop readers return.

They run over ``landing_lines`` registered as a view under its own name.
Fields are split at every comma after trailing commas are removed, which is
the same as dropping trailing empty fields.
"""

_INT = "CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+') THEN TRY_CAST({f} AS {t}) END"
_PRICE = (
    "CASE WHEN regexp_full_match(regexp_replace(replace({f}, '$', ''), '^\\s+|\\s+$', '', 'g'), "
    "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST(regexp_replace(replace({f}, '$', ''), '^\\s+|\\s+$', '', 'g') AS DECIMAL(10,2)) END"
)
_LENIENT_RE = "'^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)'"
_LENIENT = f"""CASE WHEN regexp_matches({{f}}, {_LENIENT_RE}) THEN
  TRY_CAST(make_timestamp(TRY_CAST(regexp_extract({{f}}, {_LENIENT_RE}, 1) AS BIGINT), 1, 1, 0, 0, 0)
    + to_months(TRY_CAST(regexp_extract({{f}}, {_LENIENT_RE}, 2) AS INTEGER) - 1)
    + to_days(TRY_CAST(regexp_extract({{f}}, {_LENIENT_RE}, 3) AS INTEGER) - 1)
    + to_hours(TRY_CAST(regexp_extract({{f}}, {_LENIENT_RE}, 4) AS BIGINT))
    + to_minutes(TRY_CAST(regexp_extract({{f}}, {_LENIENT_RE}, 5) AS BIGINT))
    + to_seconds(TRY_CAST(regexp_extract({{f}}, {_LENIENT_RE}, 6) AS BIGINT)) AS TIMESTAMP) END"""
_STRICT = (
    "CASE WHEN regexp_full_match({f}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
    "THEN try_strptime({f}, '%Y-%m-%d %H:%M:%S') END"
)

_SPLIT = """split_lines AS (
  SELECT file_name, line_no, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM landing_lines WHERE line_no > 1
)"""


_QFIELD = '(?:"(?:[^"]|"")*"|[^",][^,]*|)'
# Quoted dialect: a field starting with a double quote runs to its closing
# quote ("" inside stands for one quote); trailing empty fields are dropped.
_SPLIT_QUOTED = f"""split_quoted_lines AS (
  SELECT file_name, line_no, line,
    CASE WHEN regexp_full_match(line, '{_QFIELD}(?:,{_QFIELD})*') THEN
      list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",][^,]*|)', 1),
                     lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END)
    END AS raw
  FROM landing_lines WHERE line_no > 1
), split_quoted AS (
  SELECT file_name, line_no, line,
         raw[1:len(raw) - coalesce(list_position(list_transform(list_reverse(raw), lambda x: x <> ''), true), len(raw) + 1)
             + 1] AS f
  FROM split_quoted_lines WHERE raw IS NOT NULL
)"""


def _f(i: int) -> str:
    return f"f[{i}]"


def _customers(source: str = "split_lines") -> str:
    return f"""SELECT file_name, line_no, {_INT.format(f=_f(1), t='BIGINT')} AS customer_id,
           {_f(2)} AS customer_name, {_f(3)} AS gender
    FROM {source} WHERE contains(file_name, '/customers_') AND len(f) = 3"""


def _products(source: str = "split_lines") -> str:
    return f"""SELECT file_name, line_no, {_INT.format(f=_f(1), t='BIGINT')} AS product_id, {_f(2)} AS product_name,
           {_PRICE.format(f=_f(3))} AS product_price, {_INT.format(f=_f(4), t='BIGINT')} AS supplier_id,
           {_f(5)} AS supplier_name, {_INT.format(f=_f(6), t='BIGINT')} AS store_id, {_f(7)} AS store_name
    FROM {source} WHERE contains(file_name, '/products_') AND len(f) = 7"""


def _transactions(date_expr: str) -> str:
    return f"""SELECT file_name, line_no, {_INT.format(f=_f(1), t='BIGINT')} AS order_id,
           {date_expr.format(f=_f(2))} AS order_date, {_INT.format(f=_f(3), t='BIGINT')} AS product_id,
           {_INT.format(f=_f(4), t='INTEGER')} AS quantity_ordered, {_INT.format(f=_f(5), t='BIGINT')} AS customer_id,
           {_INT.format(f=_f(6), t='INTEGER')} AS time_id
    FROM split_lines WHERE contains(file_name, '/transactions_') AND len(f) = 6"""


def _accepted(body: str) -> str:
    return f"SELECT * FROM ({body}) WHERE COLUMNS(*) IS NOT NULL"


INGEST_CUSTOMER_CSV_SQL = f"WITH {_SPLIT} {_accepted(_customers())}"
INGEST_PRODUCT_CSV_SQL = f"WITH {_SPLIT} {_accepted(_products())}"
INGEST_PRODUCT_CSV_QUOTED_SQL = f"WITH {_SPLIT_QUOTED} {_accepted(_products('split_quoted'))}"
INGEST_TRANSACTION_CSV_SQL = f"WITH {_SPLIT} {_accepted(_transactions(_LENIENT))}"
INGEST_TRANSACTION_CSV_STRICT_SQL = f"WITH {_SPLIT} {_accepted(_transactions(_STRICT))}"

_ACCEPTED_KEYS = f"""accepted AS (
  SELECT file_name, line_no, customer_id AS k FROM ({_accepted(_customers())})
  UNION ALL SELECT file_name, line_no, product_id FROM ({_accepted(_products())})
  UNION ALL SELECT file_name, line_no, order_id FROM ({_accepted(_transactions(_LENIENT))})
)"""

_KIND = """CASE WHEN contains(file_name, '/customers_') THEN 'customers'
     WHEN contains(file_name, '/products_') THEN 'products'
     WHEN contains(file_name, '/transactions_') THEN 'transactions' END"""

REJECTED_CSV_LINES_SQL = f"""WITH {_SPLIT}, {_ACCEPTED_KEYS}
SELECT s.file_name, s.line_no, {_KIND.replace('file_name', 's.file_name')} AS kind, s.line,
       CASE WHEN len(s.f) <> CASE {_KIND.replace('file_name', 's.file_name')}
                                 WHEN 'customers' THEN 3 WHEN 'products' THEN 7 ELSE 6 END
            THEN 'field_count' ELSE 'bad_value' END AS reason
FROM split_lines s ANTI JOIN accepted a ON s.file_name = a.file_name AND s.line_no = a.line_no"""

CSV_FILE_ACCOUNTING_SQL = f"""WITH {_SPLIT}, {_ACCEPTED_KEYS},
files AS (SELECT file_name, count(*) FILTER (WHERE line_no > 1) AS data_lines FROM landing_lines GROUP BY 1),
parsed AS (SELECT file_name, count(*) AS parsed, count(DISTINCT k) AS distinct_keys FROM accepted GROUP BY 1)
SELECT f.file_name, {_KIND.replace('file_name', 'f.file_name')} AS kind, f.data_lines,
       coalesce(p.parsed, 0) AS parsed, f.data_lines - coalesce(p.parsed, 0) AS rejected,
       coalesce(p.distinct_keys, 0) AS distinct_keys
FROM files f LEFT JOIN parsed p ON f.file_name = p.file_name"""

def drop_ctes(dialect: str = "plain") -> str:
    """Accepted records of each kind as CTEs, for statements that load the
    drop; master files are split in ``dialect``, transactions always plain."""
    master = "split_lines" if dialect == "plain" else "split_quoted"
    extra = f", {_SPLIT_QUOTED}" if dialect == "quoted" else ""
    return f"""{_SPLIT}{extra},
drop_customers AS ({_accepted(_customers(master))}),
drop_products AS ({_accepted(_products(master))}),
drop_transactions AS ({_accepted(_transactions(_LENIENT))}),
first_drop_customers AS (
  SELECT * FROM drop_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY file_name, line_no) = 1
),
first_drop_products AS (
  SELECT * FROM drop_products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY file_name, line_no) = 1
)"""


DROP_CTES = drop_ctes("plain")
