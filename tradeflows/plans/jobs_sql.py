"""DuckDB SQL stating what the named jobs return, used to test them.

Each constant is a complete query over the release tables registered as
views under their own names (flow_records, flow_files, countries, products,
run_requests).  The shared steps -- catalog, typed rows, file verdicts,
clean and enriched flows -- are common table expressions so every statement
reads on its own.
"""

# Missing-value tokens of flow files, as a SQL list.
_TOKENS = ("'', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', "
           "'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'")
_INT = "'[+-]?[0-9]+'"
_NUM = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _int(c):
    return f"CASE WHEN regexp_full_match(trim({c}), {_INT}) THEN TRY_CAST(trim({c}) AS BIGINT) END"


def _num(c):
    return f"CASE WHEN regexp_full_match(trim({c}), {_NUM}) THEN TRY_CAST(trim({c}) AS DOUBLE) END"


def _tok(c):
    return f"(trim({c}) IN ({_TOKENS}))"


def _bad_num(c):
    return f"({c} IS NOT NULL AND NOT {_tok(c)} AND NOT regexp_full_match(trim({c}), {_NUM}))"


def _miss(c):
    return f"CASE WHEN NOT {_tok(c)} THEN trim({c}) END"


_ROW_OK = f"NOT ({_int('t')} IS NULL OR {_int('i')} IS NULL OR {_int('j')} IS NULL OR {_bad_num('v')} OR {_bad_num('q')})"

CATALOG_CTE = """
parents AS (SELECT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS parent FROM flow_files),
top AS (
  SELECT path, regexp_extract(path, '[^/]*$') AS file_name
  FROM parents
  WHERE parent = (SELECT arg_min(parent, length(parent)) FROM parents) AND suffix(path, '.csv')
),
roles AS (
  SELECT path, file_name,
         CASE WHEN contains(file_name, 'BACI_HS') THEN 'flows'
              WHEN contains(file_name, 'country_codes') THEN 'countries'
              WHEN contains(file_name, 'product_codes') THEN 'products'
              ELSE 'other' END AS role
  FROM top
),
catalog AS (
  SELECT path, file_name, role,
         (role = 'flows' OR (role IN ('countries', 'products')
                             AND file_name = min(file_name) OVER (PARTITION BY role))) AS selected
  FROM roles
)"""

SCAN_CTE = f"""
scan AS (
  SELECT file_name, line_no, {_int('t')} AS t, {_int('i')} AS i, {_int('j')} AS j,
         {_miss('k')} AS k, {_num('v')} AS v, {_num('q')} AS q, {_ROW_OK} AS row_ok,
         {_tok('v')} AS v_tok, {_tok('q')} AS q_tok
  FROM flow_records
)"""

STATUS_CTE = CATALOG_CTE + "," + SCAN_CTE + """,
flowfiles AS (
  SELECT c.file_name, f.header, list_transform(str_split(f.header, ','), lambda x: trim(x)) AS cols
  FROM catalog c JOIN flow_files f ON f.path = c.path
  WHERE c.role = 'flows' AND c.selected
),
stats AS (
  SELECT file_name, count(*) AS rows,
         count(*) FILTER (WHERE v_tok) AS missing_v, count(*) FILTER (WHERE q_tok) AS missing_q,
         count(*) FILTER (WHERE NOT row_ok) AS bad_rows,
         min(line_no) FILTER (WHERE NOT row_ok) AS first_bad_line,
         count(*) FILTER (WHERE t IS NOT NULL
                            AND t <> TRY_CAST(regexp_extract(file_name, '_Y([0-9]{4})', 1) AS BIGINT)) AS late_rows
  FROM scan GROUP BY file_name
),
status AS (
  SELECT ff.file_name,
         coalesce(s.rows, 0) AS rows,
         coalesce(s.missing_v, 0) AS missing_v,
         CASE WHEN coalesce(list_contains(ff.cols, 'q'), false) THEN coalesce(s.missing_q, 0) ELSE 0 END AS missing_q,
         NOT coalesce(list_contains(ff.cols, 'q'), false) AS q_absent,
         coalesce(s.bad_rows, 0) AS bad_rows, s.first_bad_line,
         coalesce(s.late_rows, 0) AS late_rows,
         CASE WHEN coalesce(s.rows, 0) = 0 THEN 'empty'
              WHEN NOT coalesce(list_contains(ff.cols, 't') AND list_contains(ff.cols, 'i')
                                AND list_contains(ff.cols, 'j') AND list_contains(ff.cols, 'k'), false)
                THEN 'missing_column'
              WHEN s.bad_rows > 0 THEN 'bad_value' END AS reason
  FROM flowfiles ff LEFT JOIN stats s USING (file_name)
),
unioned AS (
  SELECT s.file_name, s.line_no, s.t, s.i, s.j, s.k, s.v, s.q, NOT st.q_absent AS has_q
  FROM scan s JOIN status st ON st.file_name = s.file_name AND st.reason IS NULL
),
clean AS (
  SELECT file_name, line_no, t, i, j, k, coalesce(v, 0.0) AS v,
         CASE WHEN has_q THEN coalesce(q, 0.0) END AS q
  FROM unioned
)"""

ENRICHED_CTE = STATUS_CTE + """,
enriched AS (
  SELECT c.t, c.i, c.j, c.k, c.v, c.q,
         e.country_code, e.country_name AS exporter_name, e.country_iso2 AS exporter_iso2,
         e.country_iso3 AS exporter_iso3,
         m.country_code AS country_code_importer, m.country_name AS importer_name,
         m.country_iso2 AS importer_iso2, m.country_iso3 AS importer_iso3,
         p.code, p.description
  FROM clean c
  LEFT JOIN countries e ON c.i = e.country_code
  LEFT JOIN countries m ON c.j = m.country_code
  LEFT JOIN products p ON c.k = p.code
)"""


def _with(cte: str, body: str) -> str:
    return "WITH " + cte.strip() + "\n" + body.strip()


CATALOG_FILES_SQL = _with(CATALOG_CTE, "SELECT path, file_name, role, selected FROM catalog")

SCAN_FLOWS_SQL = _with(SCAN_CTE, "SELECT file_name, line_no, t, i, j, k, v, q, row_ok FROM scan")

NORMALIZE_MISSING_SQL = f"SELECT file_name, line_no, {_miss('k')} AS k, {_miss('v')} AS v, {_miss('q')} AS q FROM flow_records"

QUARANTINE_BAD_ROWS_SQL = f"""
SELECT file_name, line_no, t, i, j, v, q,
       list_filter([CASE WHEN {_int('t')} IS NULL THEN 't' END,
                    CASE WHEN {_int('i')} IS NULL THEN 'i' END,
                    CASE WHEN {_int('j')} IS NULL THEN 'j' END,
                    CASE WHEN {_bad_num('v')} THEN 'v' END,
                    CASE WHEN {_bad_num('q')} THEN 'q' END], lambda x: x IS NOT NULL) AS bad_columns
FROM flow_records
WHERE NOT ({_ROW_OK})"""

SKIP_BAD_FILES_SQL = _with(STATUS_CTE, """
SELECT file_name, reason,
       CASE WHEN reason = 'bad_value' THEN bad_rows ELSE 0 END AS bad_rows,
       CASE WHEN reason = 'bad_value' THEN first_bad_line END AS first_bad_line
FROM status WHERE reason IS NOT NULL""")

FILE_QUALITY_REPORT_SQL = _with(STATUS_CTE, """
SELECT file_name, rows, missing_v, missing_q, q_absent, bad_rows, late_rows, reason IS NULL AS accepted
FROM status""")

UNION_FLOWS_SQL = _with(STATUS_CTE, "SELECT file_name, line_no, t, i, j, k, v, q FROM unioned")

FILL_MEASURES_SQL = _with(STATUS_CTE, "SELECT file_name, line_no, t, i, j, k, v, q FROM clean")

CAST_KEYS_SQL = _with(STATUS_CTE, """
SELECT file_name, line_no, k, k_padded,
       k IN (SELECT code FROM products) IS TRUE AS matched,
       k_padded IN (SELECT code FROM products) IS TRUE AS matched_padded
FROM (SELECT file_name, line_no, k,
             CASE WHEN regexp_full_match(k, '[0-9]+') AND length(k) < 6 THEN lpad(k, 6, '0') ELSE k END AS k_padded
      FROM clean)""")

LOAD_COUNTRIES_SQL = "SELECT CAST(country_code AS BIGINT) AS country_code, country_name, country_iso2, country_iso3 FROM countries"

LOAD_PRODUCTS_SQL = "SELECT code, description FROM products"

READ_TABLE_SQL = "SELECT code, description FROM products"

ROLE_COLUMNS_SQL = """
SELECT 'exporter' AS role, country_code AS code, country_name AS name, country_iso2 AS iso2, country_iso3 AS iso3 FROM countries
UNION ALL
SELECT 'importer', country_code, country_name, country_iso2, country_iso3 FROM countries"""

DUPLICATE_LOOKUP_KEYS_SQL = """
SELECT 'countries' AS lookup, CAST(country_code AS VARCHAR) AS code, count(*) AS copies
FROM countries GROUP BY country_code HAVING count(*) > 1
UNION ALL
SELECT 'products', code, count(*) FROM products GROUP BY code HAVING count(*) > 1"""

JOIN_EXPORTER_SQL = _with(STATUS_CTE, """
SELECT c.file_name, c.line_no, c.i, e.country_code, e.country_name AS exporter_name,
       e.country_iso2 AS exporter_iso2, e.country_iso3 AS exporter_iso3
FROM clean c LEFT JOIN countries e ON c.i = e.country_code""")

JOIN_IMPORTER_SQL = _with(STATUS_CTE, """
SELECT c.file_name, c.line_no, c.j, m.country_code AS country_code_importer, m.country_name AS importer_name,
       m.country_iso2 AS importer_iso2, m.country_iso3 AS importer_iso3
FROM clean c LEFT JOIN countries m ON c.j = m.country_code""")

JOIN_PRODUCT_SQL = _with(STATUS_CTE, """
SELECT c.file_name, c.line_no, c.k, p.code, p.description
FROM clean c LEFT JOIN products p ON c.k = p.code""")

ENRICH_FLOWS_SQL = _with(ENRICHED_CTE, "SELECT * FROM enriched")

UNMATCHED_CODES_SQL = _with(STATUS_CTE, """
SELECT 'exporter' AS kind, CAST(i AS VARCHAR) AS code, count(*) AS rows, sum(v) AS total_value
FROM clean WHERE i NOT IN (SELECT country_code FROM countries) GROUP BY i
UNION ALL
SELECT 'importer', CAST(j AS VARCHAR), count(*), sum(v)
FROM clean WHERE j NOT IN (SELECT country_code FROM countries) GROUP BY j
UNION ALL
SELECT 'product', k, count(*), sum(v)
FROM clean WHERE k IS NULL OR k NOT IN (SELECT code FROM products) GROUP BY k""")

TOP_EXPORTERS_SQL = _with(ENRICHED_CTE, """
SELECT exporter_name AS country, sum(v) AS total_trade_value
FROM enriched WHERE exporter_name IS NOT NULL
GROUP BY exporter_name ORDER BY total_trade_value DESC, country LIMIT 10""")

TOP_IMPORTERS_SQL = _with(ENRICHED_CTE, """
SELECT importer_name AS country, sum(v) AS total_trade_value
FROM enriched WHERE importer_name IS NOT NULL
GROUP BY importer_name ORDER BY total_trade_value DESC, country LIMIT 10""")

TRADE_BALANCE_SQL = _with(ENRICHED_CTE, """
SELECT year, country_code, sum(exports) AS exports, sum(imports) AS imports,
       sum(exports) - sum(imports) AS balance
FROM (SELECT t AS year, i AS country_code, v AS exports, 0.0 AS imports FROM enriched
      UNION ALL
      SELECT t, j, 0.0, v FROM enriched)
GROUP BY year, country_code""")

TOP_PRODUCTS_SQL = _with(ENRICHED_CTE, """
SELECT k AS product_code, description AS product_description, sum(v) AS total_trade_value
FROM enriched WHERE k IS NOT NULL AND description IS NOT NULL
GROUP BY k, description ORDER BY total_trade_value DESC, product_code, product_description LIMIT 10""")

YEARLY_TOTALS_SQL = _with(ENRICHED_CTE, """
SELECT t AS year, sum(v) AS total_trade_value FROM enriched GROUP BY t ORDER BY t""")

TOP_EXPORTERS_BY_YEAR_SQL = _with(ENRICHED_CTE, """
SELECT year, CAST(rank AS INTEGER) AS rank, country, total_trade_value FROM (
  SELECT t AS year, exporter_name AS country, sum(v) AS total_trade_value,
         row_number() OVER (PARTITION BY t ORDER BY sum(v) DESC, exporter_name) AS rank
  FROM enriched WHERE exporter_name IS NOT NULL GROUP BY t, exporter_name)
WHERE rank <= 10""")

TOTAL_TRADE_SQL = _with(ENRICHED_CTE, "SELECT coalesce(sum(v), 0.0) AS total_trade_value FROM enriched")

UNIQUE_COUNTRIES_SQL = _with(ENRICHED_CTE, """
SELECT (SELECT count(DISTINCT i) + count(DISTINCT j) FROM enriched) AS unique_countries,
       (SELECT count(DISTINCT c) FROM (SELECT i AS c FROM enriched UNION ALL SELECT j FROM enriched)) AS distinct_countries""")

UNIQUE_PRODUCTS_SQL = _with(ENRICHED_CTE, "SELECT count(DISTINCT k) AS unique_products FROM enriched")

SUMMARY_METRICS_SQL = _with(ENRICHED_CTE, """
SELECT 'Total Trade Value' AS metric, CAST(coalesce(sum(v), 0.0) AS DOUBLE) AS value FROM enriched
UNION ALL SELECT 'Unique Countries', CAST(count(DISTINCT i) + count(DISTINCT j) AS DOUBLE) FROM enriched
UNION ALL SELECT 'Unique Products', CAST(count(DISTINCT k) AS DOUBLE) FROM enriched""")

SUMMARY_REPORT_SQL = _with(ENRICHED_CTE, """,
ex AS (
  SELECT row_number() OVER (ORDER BY total DESC, country) AS position, country, total AS exporter_total FROM (
    SELECT exporter_name AS country, sum(v) AS total FROM enriched WHERE exporter_name IS NOT NULL
    GROUP BY exporter_name ORDER BY total DESC, country LIMIT 10)
),
pr AS (
  SELECT row_number() OVER (ORDER BY total DESC, product_code, product_description) AS position,
         product_code, product_description, total AS product_total FROM (
    SELECT k AS product_code, description AS product_description, sum(v) AS total FROM enriched
    WHERE k IS NOT NULL AND description IS NOT NULL GROUP BY k, description
    ORDER BY total DESC, product_code, product_description LIMIT 10)
),
yr AS (
  SELECT row_number() OVER (ORDER BY t) AS position, t AS year, sum(v) AS year_total FROM enriched GROUP BY t
),
me AS (
  SELECT 1 AS position, 'Total Trade Value' AS metric, CAST(coalesce(sum(v), 0.0) AS DOUBLE) AS value FROM enriched
  UNION ALL SELECT 2, 'Unique Countries', CAST(count(DISTINCT i) + count(DISTINCT j) AS DOUBLE) FROM enriched
  UNION ALL SELECT 3, 'Unique Products', CAST(count(DISTINCT k) AS DOUBLE) FROM enriched
),
pos AS (SELECT position FROM ex UNION SELECT position FROM pr UNION SELECT position FROM yr UNION SELECT position FROM me)
SELECT CAST(pos.position AS BIGINT) AS position, ex.country, ex.exporter_total, pr.product_code, pr.product_description,
       pr.product_total, yr.year, yr.year_total, me.metric, me.value
FROM pos LEFT JOIN ex USING (position) LEFT JOIN pr USING (position)
         LEFT JOIN yr USING (position) LEFT JOIN me USING (position)
ORDER BY position""".lstrip())

SAMPLE_PLAN_SQL = _with(ENRICHED_CTE, """
SELECT t, i, j, count(*) AS rows,
       CAST(round_even(count(*) * 0.01::DOUBLE, 0) AS BIGINT) AS kept_default,
       CAST(round_even(count(*) * 0.25::DOUBLE, 0) AS BIGINT) AS kept_quarter
FROM enriched GROUP BY t, i, j""")

PROFILE_TABLE_SQL = f"""
WITH first AS (SELECT * FROM flow_records ORDER BY file_name, line_no LIMIT 5),
kinds AS (
  SELECT c, count(*) FILTER (WHERE x IS NOT NULL) AS n,
         count(*) FILTER (WHERE x IS NOT NULL AND NOT regexp_full_match(x, {_INT})) AS not_int,
         count(*) FILTER (WHERE x IS NOT NULL AND NOT regexp_full_match(x, {_NUM})) AS not_num
  FROM (SELECT unnest(['file_name', 't', 'i', 'j', 'k', 'v', 'q']) AS c,
               unnest([{_miss('file_name')}, {_miss('t')}, {_miss('i')}, {_miss('j')}, {_miss('k')},
                       {_miss('v')}, {_miss('q')}]) AS x
        FROM flow_records)
  GROUP BY c
),
ex AS (
  SELECT 'file_name' AS c, list(file_name ORDER BY file_name, line_no) AS examples FROM first
  UNION ALL SELECT 'line_no', list(CAST(line_no AS VARCHAR) ORDER BY file_name, line_no) FROM first
  UNION ALL SELECT 't', list(t ORDER BY file_name, line_no) FROM first
  UNION ALL SELECT 'i', list(i ORDER BY file_name, line_no) FROM first
  UNION ALL SELECT 'j', list(j ORDER BY file_name, line_no) FROM first
  UNION ALL SELECT 'k', list(k ORDER BY file_name, line_no) FROM first
  UNION ALL SELECT 'v', list(v ORDER BY file_name, line_no) FROM first
  UNION ALL SELECT 'q', list(q ORDER BY file_name, line_no) FROM first
),
types AS (
  SELECT c, CASE WHEN n = 0 THEN 'string' WHEN not_int = 0 THEN 'bigint' WHEN not_num = 0 THEN 'double'
                 ELSE 'string' END AS data_type FROM kinds
  UNION ALL SELECT 'line_no', 'bigint'
)
SELECT types.c AS column_name,
       CAST(list_position(['file_name', 'line_no', 't', 'i', 'j', 'k', 'v', 'q'], types.c) AS INTEGER) AS position,
       data_type, examples
FROM types JOIN ex USING (c)"""

SHARED_KEY_COLUMNS_SQL = """
WITH h AS (SELECT DISTINCT header FROM flow_files WHERE header IS NOT NULL),
n AS (SELECT DISTINCT header, unnest(str_split(header, ',')) AS column_name FROM h)
SELECT a.header AS left_header, b.header AS right_header, a.column_name
FROM n a JOIN n b ON a.column_name = b.column_name AND a.header < b.header"""

_PAIR_METRICS = """
lv AS (
  SELECT DISTINCT c, fam, x FROM (
    SELECT unnest(['t', 'i', 'j', 'k']) AS c, unnest(['integer', 'integer', 'integer', 'text']) AS fam,
           unnest([CAST(t AS VARCHAR), CAST(i AS VARCHAR), CAST(j AS VARCHAR), k]) AS x FROM clean)
  WHERE x IS NOT NULL
),
rv AS (
  SELECT DISTINCT tbl, c, fam, x FROM (
    SELECT 'countries' AS tbl,
           unnest(['country_code', 'country_name', 'country_iso2', 'country_iso3']) AS c,
           unnest(['integer', 'text', 'text', 'text']) AS fam,
           unnest([CAST(country_code AS VARCHAR), country_name, country_iso2, country_iso3]) AS x
    FROM countries
    UNION ALL
    SELECT 'products', unnest(['code', 'description']), unnest(['text', 'text']), unnest([code, description])
    FROM products)
  WHERE x IS NOT NULL
),
ls AS (SELECT c, fam, count(*) AS n FROM lv GROUP BY c, fam),
rs AS (SELECT tbl, c, fam, count(*) AS n FROM rv GROUP BY tbl, c, fam),
both_ AS (SELECT r.tbl, l.c AS lc, r.c AS rc, count(*) AS n FROM lv l JOIN rv r ON l.fam = r.fam AND l.x = r.x
          GROUP BY r.tbl, l.c, r.c),
scored AS (
  SELECT rs.tbl AS right_table, ls.c AS left_column, rs.c AS right_column,
         coalesce(b.n, 0) / ls.n AS containment,
         coalesce(b.n, 0) / (ls.n + rs.n - coalesce(b.n, 0)) AS jaccard
  FROM ls JOIN rs ON ls.fam = rs.fam
  LEFT JOIN both_ b ON b.tbl = rs.tbl AND b.lc = ls.c AND b.rc = rs.c
)"""

RENAMED_KEY_COLUMNS_SQL = _with(STATUS_CTE + "," + _PAIR_METRICS, """
SELECT right_table, left_column, right_column, CAST(containment AS DOUBLE) AS containment,
       CAST(jaccard AS DOUBLE) AS jaccard
FROM scored WHERE containment >= 0.9""")

DISCOVER_JOIN_KEYS_SQL = _with(STATUS_CTE + "," + _PAIR_METRICS, """
SELECT right_table, left_column, right_column, 'overlap' AS reason, CAST(containment AS DOUBLE) AS containment,
       CAST(jaccard AS DOUBLE) AS jaccard
FROM scored WHERE containment >= 0.9""")

VALIDATE_RUN_OPTIONS_SQL = r"""
SELECT request_id, requested_at, reason IS NULL AS valid, reason,
       CASE WHEN reason IS NULL THEN base || '.' || file_format END AS data_path,
       CASE WHEN reason IS NULL THEN base || '_summary.csv' END AS summary_path,
       CASE WHEN reason IS NULL THEN base || '_metadata.json' END AS metadata_path,
       CASE WHEN reason IS NULL AND sampling THEN frac END AS sample_fraction
FROM (
  SELECT request_id, requested_at, file_format, sampling, frac,
         regexp_replace(output_file, '([^/])\.[^/.]*$', '\1') AS base,
         CASE WHEN input_dir IS NULL THEN 'missing_input_dir'
              WHEN output_file IS NULL THEN 'missing_output_file'
              WHEN file_format IS NULL OR file_format NOT IN ('parquet', 'feather', 'csv') THEN 'unsupported_format'
              WHEN sampling AND (isnan(frac) OR frac < 0 OR frac > 1) THEN 'bad_fraction' END AS reason
  FROM (SELECT *, coalesce(use_sample, true) AS sampling, coalesce(sample_frac, 0.01)::DOUBLE AS frac
        FROM run_requests))"""

RUN_MANIFEST_SQL = _with(ENRICHED_CTE, """
SELECT (SELECT arg_min(parent, length(parent)) FROM parents) AS input_directory,
       '/out/run/flows.parquet' AS output_file, 'parquet' AS file_format, false AS use_sample,
       CAST(NULL AS DOUBLE) AS sample_fraction, CAST(NULL AS BIGINT) AS seed,
       (SELECT count(*) FROM enriched) AS total_rows_processed,
       (SELECT count(*) FROM status) AS total_files_processed,
       (SELECT count(*) FROM status WHERE reason IS NOT NULL) AS files_rejected""")

WRITE_SUMMARY_SQL = "SELECT position AS line_no, country, exporter_total, product_code, product_description, " \
    "product_total, year, year_total, metric, value FROM (" + SUMMARY_REPORT_SQL + ")"


# Job name -> the SQL stating its result.
_PADDED = "CASE WHEN regexp_full_match(k, '[0-9]+') AND length(k) < 6 THEN lpad(k, 6, '0') ELSE k END"

REPAIR_QUANTITIES_SQL = _with(STATUS_CTE + f""",
ratios AS (
  SELECT *, {_PADDED} AS product, CASE WHEN v > 0 AND q > 0 AND k IS NOT NULL THEN ln(v / q) END AS x FROM unioned
),
usual AS (SELECT product, median(x) AS m FROM ratios WHERE x IS NOT NULL GROUP BY product),
spreads AS (SELECT product, any_value(m) AS m, median(abs(x - m)) AS s FROM ratios JOIN usual USING (product) WHERE x IS NOT NULL GROUP BY product),
judged AS (
  SELECT r.*, m, 5 * s + 1e-9 AS room,
         x IS NOT NULL AND abs(x - m) > 5 * s + 1e-9 AS odd
  FROM ratios r LEFT JOIN spreads USING (product)
)""", """
SELECT file_name, line_no, t, i, j, k, v,
       CASE WHEN odd AND abs(ln(v / (q * 1000)) - m) <= room THEN q * 1000
            WHEN odd AND abs(ln(v / (q / 1000)) - m) <= room THEN q / 1000
            WHEN q IS NULL AND v > 0 AND m IS NOT NULL THEN v / exp(m) ELSE q END AS q,
       CASE WHEN odd AND least(abs(ln(v / (q * 1000)) - m), abs(ln(v / (q / 1000)) - m)) <= room THEN 'corrected'
            WHEN q IS NOT NULL THEN 'kept'
            WHEN v > 0 AND m IS NOT NULL THEN 'estimated' ELSE 'missing' END AS q_status
FROM judged""")

EXPORT_GROWTH_MARGINS_SQL = _with(STATUS_CTE + f""",
lanes AS (SELECT t, i, j, {_PADDED} AS product, sum(v) AS value FROM clean WHERE v > 0 AND k IS NOT NULL GROUP BY ALL),
years AS (SELECT DISTINCT t FROM lanes WHERE t - 1 IN (SELECT t FROM lanes)),
now AS (SELECT * FROM lanes WHERE t IN (SELECT t FROM years)),
past AS (SELECT t + 1 AS t, i, j, product, value FROM lanes WHERE t + 1 IN (SELECT t FROM years)),
both_years AS (
  SELECT coalesce(n.t, p.t) AS t, coalesce(n.i, p.i) AS i, n.value AS now, p.value AS before
  FROM now n FULL JOIN past p ON n.t = p.t AND n.i = p.i AND n.j = p.j AND n.product = p.product
)""", """
SELECT t AS year, i AS exporter,
       coalesce(sum(now) FILTER (before IS NULL), 0.0) AS won, coalesce(sum(before) FILTER (now IS NULL), 0.0) AS lost,
       coalesce(sum(before) FILTER (now IS NOT NULL), 0.0) AS continued_before,
       coalesce(sum(now) FILTER (before IS NOT NULL), 0.0) AS continued_now
FROM both_years GROUP BY t, i""")

TOP_TRADE_LANES_SQL = _with(STATUS_CTE + f""",
lanes AS (
  SELECT t AS year, i AS exporter, j AS importer, {_PADDED} AS product, round(sum(v), 3) AS value
  FROM clean WHERE v > 0 AND k IS NOT NULL GROUP BY ALL
)""", """
SELECT year, row_number() OVER (PARTITION BY year ORDER BY value DESC, exporter, importer, product) AS place,
       exporter, importer, product, value
FROM lanes QUALIFY place <= 10""")

ORACLE_SQL = {
    "catalog_files": CATALOG_FILES_SQL,
    "scan_flows": SCAN_FLOWS_SQL,
    "normalize_missing": NORMALIZE_MISSING_SQL,
    "quarantine_bad_rows": QUARANTINE_BAD_ROWS_SQL,
    "skip_bad_files": SKIP_BAD_FILES_SQL,
    "file_quality_report": FILE_QUALITY_REPORT_SQL,
    "union_flows": UNION_FLOWS_SQL,
    "fill_measures": FILL_MEASURES_SQL,
    "cast_keys": CAST_KEYS_SQL,
    "repair_quantities": REPAIR_QUANTITIES_SQL,
    "export_growth_margins": EXPORT_GROWTH_MARGINS_SQL,
    "top_trade_lanes": TOP_TRADE_LANES_SQL,
    "load_countries": LOAD_COUNTRIES_SQL,
    "load_products": LOAD_PRODUCTS_SQL,
    "read_table": READ_TABLE_SQL,
    "role_columns": ROLE_COLUMNS_SQL,
    "duplicate_lookup_keys": DUPLICATE_LOOKUP_KEYS_SQL,
    "join_exporter": JOIN_EXPORTER_SQL,
    "join_importer": JOIN_IMPORTER_SQL,
    "join_product": JOIN_PRODUCT_SQL,
    "enrich_flows": ENRICH_FLOWS_SQL,
    "unmatched_codes": UNMATCHED_CODES_SQL,
    "top_exporters": TOP_EXPORTERS_SQL,
    "top_products": TOP_PRODUCTS_SQL,
    "top_importers": TOP_IMPORTERS_SQL,
    "trade_balance": TRADE_BALANCE_SQL,
    "yearly_totals": YEARLY_TOTALS_SQL,
    "top_exporters_by_year": TOP_EXPORTERS_BY_YEAR_SQL,
    "total_trade": TOTAL_TRADE_SQL,
    "unique_countries": UNIQUE_COUNTRIES_SQL,
    "unique_products": UNIQUE_PRODUCTS_SQL,
    "summary_metrics": SUMMARY_METRICS_SQL,
    "summary_report": SUMMARY_REPORT_SQL,
    "sample_plan": SAMPLE_PLAN_SQL,
    "profile_table": PROFILE_TABLE_SQL,
    "shared_key_columns": SHARED_KEY_COLUMNS_SQL,
    "renamed_key_columns": RENAMED_KEY_COLUMNS_SQL,
    "discover_join_keys": DISCOVER_JOIN_KEYS_SQL,
    "validate_run_options": VALIDATE_RUN_OPTIONS_SQL,
    "run_manifest": RUN_MANIFEST_SQL,
    "write_summary": WRITE_SUMMARY_SQL,
}
