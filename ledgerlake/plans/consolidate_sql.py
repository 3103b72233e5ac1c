"""Reference SQL (DuckDB dialect) for the statement-file jobs, over the raw tables as views.

Each constant states in plain SQL what one job returns; tests run it next to the Spark job.
The fragments at the top spell out the shared text rules once.
"""

from __future__ import annotations

_UPPER_ASCII = "translate({x}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"


def sql_is_claim(x: str) -> str:
    u = _UPPER_ASCII.format(x=x)
    return f"coalesce({u} LIKE '%EVENTO%' OR {u} LIKE '%SINISTRO%', false)"


def sql_parse_amount(x: str) -> str:
    s = f"trim(replace(replace({x}, '.', ''), ',', '.'))"
    return f"(CASE WHEN regexp_matches({s}, '^[+-]?[0-9]+(\\.[0-9]+)?$') THEN TRY_CAST({s} AS DECIMAL(18,2)) END)"


def sql_coerce_id(x: str) -> str:
    s = f"trim({x})"
    w = f"TRY_CAST({s} AS DECIMAL(38,18))"
    return (
        f"(CASE WHEN regexp_matches({s}, '^([+-]?[0-9]+)(\\.0*)?$') "
        f"THEN TRY_CAST(regexp_extract({s}, '^([+-]?[0-9]+)(\\.0*)?$', 1) AS BIGINT) "
        f"WHEN regexp_matches({s}, '^[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?$') "
        f"THEN (CASE WHEN {w} = floor({w}) THEN TRY_CAST({w} AS BIGINT) END) END)"
    )


def sql_normalize(x: str) -> str:
    return f"upper(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'))"


def sql_first_position(names: str, keywords: tuple[str, ...]) -> str:
    cond = " OR ".join(f"contains(n, '{k}')" for k in keywords)
    return f"list_position(list_transform({names}, lambda n: coalesce({cond}, false)), true)"


SQL_BASE_NAME = "regexp_extract({x}, '([^/]*)$', 1)"

LEDGER_FILES_SQL = f"""
SELECT file_id, archive_id, member_path, landed_at,
       list_transform(header, lambda h: {sql_normalize('h')}) AS names
FROM statement_files
WHERE header IS NOT NULL AND lower(member_path) LIKE '%.csv'
"""

SELECT_PERIOD_ARCHIVES_SQL = r"""
WITH a AS (
  SELECT archive_id, path, is_valid,
         regexp_extract(path, '^(.*)/[^/]*/[^/]*$', 1) AS root,
         regexp_extract(path, '/([^/]*)/[^/]*$', 1) AS dir_year,
         regexp_extract(path, '([^/]*)$', 1) AS name
  FROM statement_archives),
c AS (
  SELECT root, archive_id, path, is_valid, dir_year,
         CASE WHEN regexp_matches(name, '^([1-4])T([0-9]{4})\.zip$') THEN 1
              WHEN regexp_matches(name, '^([1-4])T ([0-9]{4})\.zip$') THEN 2
              WHEN regexp_matches(name, '^Demonstracoes_Contabeis_([1-4])T([0-9]{4})\.zip$') THEN 3 END AS prio,
         CAST(regexp_extract(name, '([1-4])T ?([0-9]{4})\.zip$', 1) AS INTEGER) AS q,
         regexp_extract(name, '([1-4])T ?([0-9]{4})\.zip$', 2) AS y_text
  FROM a WHERE root <> ''),
cand AS (SELECT *, CAST(y_text AS INTEGER) AS year FROM c WHERE prio IS NOT NULL AND dir_year = y_text),
best AS (SELECT root, year, q, min(CASE WHEN is_valid THEN prio END) AS bprio, count(*) AS n
         FROM cand GROUP BY root, year, q),
pick AS (
  SELECT b.root, b.year, b.q, b.n, min(c.archive_id) AS archive_id, min(c.path) AS path
  FROM best b LEFT JOIN cand c
    ON c.root = b.root AND c.year = b.year AND c.q = b.q AND c.prio = b.bprio AND c.is_valid
  GROUP BY b.root, b.year, b.q, b.n),
grid AS (
  SELECT r.root, CAST(y.year AS INTEGER) AS year, CAST(q.q AS INTEGER) AS q
  FROM (SELECT DISTINCT root FROM a WHERE root <> '') r, range(2019, 2025) y(year), range(1, 5) q(q))
SELECT g.root, g.year, CAST(g.q AS VARCHAR) || 'T' AS quarter, p.archive_id, p.path,
       CASE WHEN p.archive_id IS NOT NULL THEN 'chosen' WHEN p.n > 0 THEN 'corrupt' ELSE 'missing' END AS status
FROM grid g LEFT JOIN pick p ON p.root = g.root AND p.year = g.year AND p.q = g.q
"""

# The consolidation file set: loose files and members of chosen archives that are CSV ledgers
# with a description column, with their sort key.
SELECTED_FILES_SQL = f"""
WITH periods AS ({SELECT_PERIOD_ARCHIVES_SQL}),
chosen AS (SELECT archive_id, path AS archive_path FROM periods WHERE status = 'chosen'),
lf AS ({LEDGER_FILES_SQL})
SELECT lf.*, ch.archive_path,
       CASE WHEN ch.archive_path IS NULL THEN lf.member_path ELSE ch.archive_path || '/' || lf.member_path END AS sort_key,
       {sql_first_position('lf.names', ('DESC',))} AS desc_pos
FROM lf LEFT JOIN chosen ch ON lf.archive_id = ch.archive_id
WHERE (lf.archive_id IS NULL OR ch.archive_path IS NOT NULL)
  AND {sql_first_position('lf.names', ('DESC',))} IS NOT NULL
"""


def _first_union(keywords: tuple[str, ...]) -> str:
    cond = " OR ".join(f"contains(name, '{k}')" for k in keywords)
    return f"arg_min(name, f) FILTER (WHERE {cond})"


# Claim lines with the raw text under the union's registration, amount, year and quarter
# columns; the union order is the first occurrence over (sort_key, file_id, position).
CLAIM_LINES_SQL = f"""
WITH sel AS ({SELECTED_FILES_SQL}),
hn AS (SELECT sort_key, file_id, unnest(names) AS name, generate_subscripts(names, 1) AS pos FROM sel),
firsts AS (SELECT name, min((sort_key, file_id, pos)) AS f FROM hn WHERE name <> 'ARQUIVO_ORIGEM' GROUP BY name),
roles AS (SELECT {_first_union(('REG', 'CD_OPS'))} AS reg_name,
                 {_first_union(('SALDO', 'VALOR'))} AS amount_name,
                 {_first_union(('ANO',))} AS year_name,
                 {_first_union(('TRIMESTRE', 'TRI'))} AS quarter_name,
                 count(*) AS n_names
          FROM firsts)
SELECT l.file_id, l.line_no, {SQL_BASE_NAME.format(x='s.member_path')} AS source_file,
       l.fields[list_position(s.names, r.reg_name)] AS registration,
       l.fields[s.desc_pos] AS description,
       l.fields[list_position(s.names, r.amount_name)] AS amount_text,
       l.fields[list_position(s.names, r.year_name)] AS year_text,
       l.fields[list_position(s.names, r.quarter_name)] AS quarter_text,
       r.year_name IS NOT NULL AS has_year, r.quarter_name IS NOT NULL AS has_quarter,
       s.landed_at
FROM ledger_lines l JOIN sel s ON l.file_id = s.file_id CROSS JOIN roles r
WHERE len(l.fields) <= len(s.names) AND {sql_is_claim('l.fields[s.desc_pos]')}
"""

CONSOLIDATE_SQL = f"""
SELECT file_id, line_no, source_file, registration, description, {sql_parse_amount('amount_text')} AS amount
FROM ({CLAIM_LINES_SQL})
"""

DISTINCT_OPERATOR_IDS_SQL = f"""
SELECT DISTINCT {sql_coerce_id('registration')} AS operator_id FROM ({CONSOLIDATE_SQL})
"""

RECONCILE_REPORT_TOTALS_SQL = f"""
SELECT operator_id, COUNT(*) AS lines,
       CAST(COALESCE(SUM(CASE WHEN amount > 0 THEN amount END), 0) AS DECIMAL(38,2)) AS report_total,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,2)) AS load_total,
       COUNT(*) FILTER (WHERE amount IS NULL OR amount <= 0) AS dropped_lines,
       CAST(COALESCE(SUM(CASE WHEN amount > 0 THEN amount END), 0) - COALESCE(SUM(amount), 0) AS DECIMAL(38,2)) AS difference
FROM (SELECT {sql_coerce_id('registration')} AS operator_id, amount FROM ({CONSOLIDATE_SQL}))
GROUP BY operator_id
"""

CONFORM_EXPENSES_SQL = f"""
SELECT {sql_coerce_id('registration')} AS operator_id,
       CASE WHEN has_year THEN TRY_CAST({sql_coerce_id('year_text')} AS INTEGER) ELSE 2023 END AS year,
       CASE WHEN has_quarter THEN quarter_text ELSE '1T' END AS quarter,
       {sql_parse_amount('amount_text')} AS amount,
       'DESPESA ASSISTENCIAL' AS description,
       source_file
FROM ({CLAIM_LINES_SQL})
"""

ENRICH_EXPENSES_SQL = f"""
WITH c AS (SELECT file_id, line_no, {sql_coerce_id('registration')} AS operator_id, amount FROM ({CONSOLIDATE_SQL})),
r AS (SELECT {sql_coerce_id('registro_ans')} AS rid, razao_social, uf FROM registry_rows)
SELECT c.file_id, c.line_no, c.operator_id,
       COALESCE(r.razao_social, 'OPERADORA DESCONHECIDA') AS legal_name, COALESCE(r.uf, 'ND') AS state, c.amount
FROM c LEFT JOIN r ON c.operator_id IS NOT DISTINCT FROM r.rid
"""

AGGREGATE_REPORT_SQL = f"""
WITH e AS ({ENRICH_EXPENSES_SQL}),
g AS (SELECT legal_name, state, CAST(SUM(amount) AS DECIMAL(38,2)) AS total,
             CAST(SUM(amount) AS DOUBLE) / COUNT(amount) AS mean, STDDEV_SAMP(amount) AS stddev
      FROM e WHERE amount > 0 GROUP BY legal_name, state)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total DESC, legal_name, state) AS INTEGER) AS rank,
       legal_name, state, total, mean, stddev
FROM g
"""

PLACEHOLDER_REGISTRY_SQL = f"""
WITH ids AS (SELECT DISTINCT {sql_coerce_id('registration')} AS id FROM ({CONSOLIDATE_SQL})),
n AS (SELECT id, ROW_NUMBER() OVER (ORDER BY id ASC NULLS LAST) - 1 AS i FROM ids)
SELECT id AS registro_ans,
       'OPERADORA TESTE ' || CAST(i + 1 AS VARCHAR) || ' LTDA' AS razao_social,
       '00.000.000/' || CAST(1000 + i AS VARCHAR) || '-00' AS cnpj,
       ['SP', 'RJ', 'MG', 'RS', 'SC', 'PR', 'BA', 'PE'][CAST(('0x' || substr(md5(COALESCE(CAST(id AS VARCHAR), '')), 1, 8))::BIGINT % 8 AS INTEGER) + 1] AS uf,
       'Cooperativa Médica' AS modalidade
FROM n
"""

FILTER_CLAIMS_SQL = f"""
WITH lf AS ({LEDGER_FILES_SQL})
SELECT l.file_id, l.line_no, l.fields[{sql_first_position('lf.names', ('DESC',))}] AS description
FROM ledger_lines l JOIN lf ON l.file_id = lf.file_id
WHERE len(l.fields) <= len(lf.names)
  AND {sql_first_position('lf.names', ('DESC',))} IS NOT NULL
  AND {sql_is_claim('l.fields[' + sql_first_position('lf.names', ('DESC',)) + ']')}
"""

TAG_SOURCE_FILE_SQL = f"""
WITH lf AS ({LEDGER_FILES_SQL})
SELECT l.file_id, l.line_no, {SQL_BASE_NAME.format(x='lf.member_path')} AS source_file, a.path AS archive_path
FROM ledger_lines l JOIN lf ON l.file_id = lf.file_id
LEFT JOIN statement_archives a ON a.archive_id = lf.archive_id
WHERE len(l.fields) <= len(lf.names)
"""

SCAN_LEDGERS_SQL = f"""
WITH lf AS ({LEDGER_FILES_SQL})
SELECT l.file_id, l.line_no, lf.names AS header,
       list_transform(range(1, len(lf.names) + 1), lambda i: l.fields[i]) AS "values"
FROM ledger_lines l JOIN lf ON l.file_id = lf.file_id
WHERE len(l.fields) <= len(lf.names)
"""

NORMALIZE_HEADERS_SQL = f"""
SELECT file_id, CAST(generate_subscripts(header, 1) AS INTEGER) AS position, unnest(header) AS raw_name,
       {sql_normalize('unnest(header)')} AS name
FROM statement_files WHERE header IS NOT NULL
"""

COERCE_NUMERIC_SQL = f"""
WITH lf AS (SELECT *, {sql_first_position('names', ('REG', 'CD_OPS'))} AS reg_pos FROM ({LEDGER_FILES_SQL}))
SELECT l.file_id, l.line_no, l.fields[lf.reg_pos] AS text, {sql_coerce_id('l.fields[lf.reg_pos]')} AS operator_id
FROM ledger_lines l JOIN lf ON l.file_id = lf.file_id
WHERE len(l.fields) <= len(lf.names) AND lf.reg_pos IS NOT NULL
"""

PARSE_BR_AMOUNTS_SQL = f"""
WITH lf AS ({LEDGER_FILES_SQL}),
pos AS (SELECT file_id, names, CAST(generate_subscripts(names, 1) AS INTEGER) AS position, unnest(names) AS name FROM lf),
ap AS (SELECT file_id, names, position FROM pos WHERE contains(name, 'SALDO') OR contains(name, 'VALOR'))
SELECT l.file_id, l.line_no, ap.position, l.fields[ap.position] AS text, {sql_parse_amount('l.fields[ap.position]')} AS amount
FROM ledger_lines l JOIN ap ON l.file_id = ap.file_id
WHERE len(l.fields) <= len(ap.names)
"""

SELECT_BY_KEYWORD_SQL = f"""
WITH f AS (SELECT file_id, list_transform(header, lambda h: {sql_normalize('h')}) AS names FROM statement_files WHERE header IS NOT NULL),
roles AS (
  SELECT file_id, names, 'registration' AS role, {sql_first_position('names', ('REG', 'CD_OPS'))} AS p FROM f
  UNION ALL SELECT file_id, names, 'description', {sql_first_position('names', ('DESC',))} FROM f
  UNION ALL SELECT file_id, names, 'amount', {sql_first_position('names', ('VALOR', 'SALDO', 'DESPESA'))} FROM f
  UNION ALL SELECT file_id, names, 'year', {sql_first_position('names', ('ANO',))} FROM f
  UNION ALL SELECT file_id, names, 'quarter', {sql_first_position('names', ('TRIMESTRE', 'TRI'))} FROM f)
SELECT file_id, role, CAST(p AS INTEGER) AS position, names[p] AS name FROM roles
"""

DERIVE_PERIOD_FROM_FILE_SQL = r"""
WITH j AS (
  SELECT f.file_id, regexp_extract(a.path, '([^/]*)$', 1) AS an, regexp_extract(f.member_path, '([^/]*)$', 1) AS mn
  FROM statement_files f LEFT JOIN statement_archives a ON a.archive_id = f.archive_id),
p AS (
  SELECT file_id,
         regexp_matches(an, '^(?:([1-4])T ?([0-9]{4})|Demonstracoes_Contabeis_([1-4])T([0-9]{4}))\.zip$') AS from_archive,
         regexp_matches(mn, '([1-4])T ?([0-9]{4})') AS from_member,
         an, mn
  FROM j)
SELECT file_id,
       CASE WHEN from_archive THEN CAST(regexp_extract(an, '([1-4])T ?([0-9]{4})\.zip$', 2) AS INTEGER)
            WHEN from_member THEN CAST(regexp_extract(mn, '([1-4])T ?([0-9]{4})', 2) AS INTEGER) END AS year,
       CASE WHEN from_archive THEN regexp_extract(an, '([1-4])T ?([0-9]{4})\.zip$', 1) || 'T'
            WHEN from_member THEN regexp_extract(mn, '([1-4])T ?([0-9]{4})', 1) || 'T' END AS quarter,
       CASE WHEN from_archive THEN 'archive' WHEN from_member THEN 'member' END AS origin
FROM p
"""

EXPAND_ARCHIVES_SQL = """
SELECT a.archive_id, a.path, f.file_id, f.member_path,
       CASE WHEN NOT a.is_valid THEN 'corrupt' WHEN f.file_id IS NULL THEN 'empty' ELSE 'ok' END AS status
FROM statement_archives a
LEFT JOIN statement_files f ON f.archive_id = a.archive_id AND a.is_valid
WHERE a.path LIKE '%.zip'
"""

ARRIVAL_LAG_SQL = f"""
WITH p AS ({DERIVE_PERIOD_FROM_FILE_SQL}),
f AS (
  SELECT p.year, p.quarter, s.landed_at,
         make_timestamptz(p.year + CASE WHEN p.quarter = '4T' THEN 1 ELSE 0 END,
                          CASE WHEN p.quarter = '4T' THEN 1 ELSE CAST(substr(p.quarter, 1, 1) AS INTEGER) * 3 + 1 END,
                          1, 0, 0, 0, 'UTC') AS qend
  FROM p JOIN statement_files s ON s.file_id = p.file_id
  WHERE p.year IS NOT NULL)
SELECT year, quarter, COUNT(*) AS files, MIN(landed_at) AS first_landed_at, MAX(landed_at) AS last_landed_at,
       CAST(floor((epoch_us(MAX(landed_at)) - epoch_us(MIN(qend))) / 86400000000.0) AS INTEGER) AS max_lag_days,
       COUNT(*) FILTER (WHERE landed_at > qend + INTERVAL 90 DAY) AS late_files
FROM f GROUP BY year, quarter
"""

DUPLICATE_LINES_REPORT_SQL = f"""
WITH p AS ({DERIVE_PERIOD_FROM_FILE_SQL}),
lf AS ({LEDGER_FILES_SQL})
SELECT p.year, p.quarter, l.fields, COUNT(*) AS copies, COUNT(DISTINCT l.file_id) AS files
FROM ledger_lines l JOIN lf ON l.file_id = lf.file_id JOIN p ON p.file_id = l.file_id
WHERE p.year IS NOT NULL
GROUP BY p.year, p.quarter, l.fields HAVING COUNT(*) > 1
"""

UNION_LEDGERS_SQL = f"""
WITH sel AS ({SELECTED_FILES_SQL}),
hn AS (SELECT sort_key, file_id, unnest(names) AS name, generate_subscripts(names, 1) AS pos FROM sel),
firsts AS (SELECT name, min({{'sort_key': sort_key, 'file_id': file_id, 'pos': pos}}) AS f
           FROM hn WHERE name <> 'ARQUIVO_ORIGEM' GROUP BY name),
head AS (SELECT min(f) AS h FROM firsts),
u AS (SELECT list(name ORDER BY f) AS ordered,
             count(*) FILTER (WHERE f.sort_key = (SELECT h.sort_key FROM head) AND f.file_id = (SELECT h.file_id FROM head)) AS k
      FROM firsts),
cols AS (SELECT list_concat(list_slice(ordered, 1, k), ['ARQUIVO_ORIGEM'], list_slice(ordered, k + 1, len(ordered))) AS columns FROM u)
SELECT l.file_id, l.line_no, c.columns,
       list_transform(c.columns, lambda n: CASE WHEN n = 'ARQUIVO_ORIGEM' THEN {SQL_BASE_NAME.format(x='s.member_path')}
                                            ELSE l.fields[list_position(s.names, n)] END) AS "values"
FROM ledger_lines l JOIN sel s ON l.file_id = s.file_id CROSS JOIN cols c
WHERE len(l.fields) <= len(s.names) AND {sql_is_claim('l.fields[s.desc_pos]')}
"""

CONFORM_OPERATORS_SQL = f"""
SELECT {sql_coerce_id('registro_ans')} AS operator_id, cnpj AS tax_id, razao_social AS legal_name,
       uf AS state, modalidade AS modality
FROM registry_rows
"""

STAGE_COUNTS_SQL = f"""
SELECT 'consolidated' AS stage, COUNT(*) AS rows FROM ({CONSOLIDATE_SQL})
UNION ALL SELECT 'distinct_keys', COUNT(*) FROM ({DISTINCT_OPERATOR_IDS_SQL})
UNION ALL SELECT 'operators_loaded', COUNT(*) FROM registry_rows
UNION ALL SELECT 'expenses_loaded', COUNT(*) FROM ({CONSOLIDATE_SQL})
"""


def _sql_amount_bad(x: str) -> str:
    s = f"trim(replace(replace({x}, '.', ''), ',', '.'))"
    return f"(trim({x}) <> '' AND NOT regexp_matches({s}, '^[+-]?[0-9]+(\\.[0-9]+)?$'))"


VALIDATE_LEDGER_LINES_SQL = f"""
WITH lf AS (
  SELECT *, {sql_first_position('names', ('REG', 'CD_OPS'))} AS reg_pos,
         list_filter(range(1, len(names) + 1), lambda i: contains(names[i], 'SALDO') OR contains(names[i], 'VALOR')) AS amount_positions
  FROM ({LEDGER_FILES_SQL}))
SELECT l.file_id, l.line_no,
       CASE WHEN len(l.fields) > len(lf.names) THEN 'too_many_fields'
            WHEN len(l.fields) < len(lf.names) THEN 'too_few_fields'
            WHEN lf.reg_pos IS NULL OR {sql_coerce_id('l.fields[lf.reg_pos]')} IS NULL THEN 'bad_registration'
            WHEN coalesce(list_bool_or(list_transform(lf.amount_positions, lambda p: {_sql_amount_bad('l.fields[p]')})), false) THEN 'bad_amount'
            ELSE 'ok' END AS status
FROM ledger_lines l JOIN lf ON l.file_id = lf.file_id
"""

# Claim lines of every ledger file, each file's roles bound to its own header.
INCREMENTAL_LINES_SQL = f"""
WITH lf AS (
  SELECT *, {sql_first_position('names', ('DESC',))} AS desc_pos,
         {sql_first_position('names', ('REG', 'CD_OPS'))} AS reg_pos,
         {sql_first_position('names', ('SALDO', 'VALOR'))} AS amount_pos
  FROM ({LEDGER_FILES_SQL}))
SELECT l.file_id, l.line_no, {SQL_BASE_NAME.format(x='lf.member_path')} AS source_file,
       l.fields[lf.reg_pos] AS registration, {sql_parse_amount('l.fields[lf.amount_pos]')} AS amount, lf.landed_at
FROM ledger_lines l JOIN lf ON l.file_id = lf.file_id
WHERE lf.desc_pos IS NOT NULL AND len(l.fields) <= len(lf.names) AND {sql_is_claim('l.fields[lf.desc_pos]')}
"""

CONSOLIDATE_INCREMENTAL_SQL = INCREMENTAL_LINES_SQL

CLAIMS_BY_PERIOD_STREAM_SQL = f"""
WITH c AS ({INCREMENTAL_LINES_SQL}), p AS ({DERIVE_PERIOD_FROM_FILE_SQL})
SELECT p.year, p.quarter, COUNT(DISTINCT c.file_id) AS files, COUNT(*) AS lines,
       CAST(SUM(c.amount) AS DECIMAL(38,2)) AS total, MAX(c.landed_at) AS last_landed_at
FROM c JOIN p ON c.file_id = p.file_id
WHERE p.year IS NOT NULL
GROUP BY p.year, p.quarter
"""

UPSERT_RESTATEMENTS_SQL = f"""
WITH c AS ({INCREMENTAL_LINES_SQL}), p AS ({DERIVE_PERIOD_FROM_FILE_SQL}),
k AS (
  SELECT {sql_coerce_id('c.registration')} AS operator_id, p.year, p.quarter, c.file_id, c.landed_at,
         COUNT(*) AS lines, SUM(c.amount) AS total
  FROM c JOIN p ON c.file_id = p.file_id
  WHERE p.year IS NOT NULL AND {sql_coerce_id('c.registration')} IS NOT NULL
  GROUP BY ALL)
SELECT operator_id, year, quarter, w.file_id, w.lines, CAST(w.total AS DECIMAL(38,2)) AS total, restated
FROM (SELECT operator_id, year, quarter,
             arg_max({{'file_id': file_id, 'lines': lines, 'total': total}}, (landed_at, file_id)) AS w,
             COUNT(*) > 1 AS restated
      FROM k GROUP BY operator_id, year, quarter)
"""

LOAD_WAREHOUSE_SQL = CONFORM_EXPENSES_SQL

REFRESH_ALL_SQL = f"""
SELECT 'consolidated' AS stage, COUNT(*) AS rows FROM ({CONSOLIDATE_SQL})
UNION ALL SELECT 'report', COUNT(*) FROM ({AGGREGATE_REPORT_SQL})
UNION ALL SELECT 'operators_loaded', COUNT(*) FROM registry_rows
UNION ALL SELECT 'expenses_loaded', COUNT(*) FROM ({CONSOLIDATE_SQL})
"""

PUBLISH_TABLES_SQL = """
SELECT 'operators' AS "table", CAST(NULL AS INTEGER) AS year, CAST(NULL AS VARCHAR) AS quarter, COUNT(*) AS rows FROM plan_operators
UNION ALL
SELECT 'expenses', year, quarter, COUNT(*) FROM claim_expenses GROUP BY year, quarter
"""

SKIPPED_STATEMENT_FILES_SQL = f"""
WITH f AS (SELECT file_id, archive_id, member_path, header,
                  list_transform(header, lambda h: {sql_normalize('h')}) AS names FROM statement_files),
sel AS ({SELECTED_FILES_SQL})
SELECT file_id, archive_id, member_path,
       CASE WHEN header IS NULL THEN 'unreadable'
            WHEN lower(member_path) NOT LIKE '%.csv' THEN 'not_csv'
            WHEN {sql_first_position('names', ('DESC',))} IS NULL THEN 'no_description' END AS reason
FROM f
WHERE header IS NULL OR lower(member_path) NOT LIKE '%.csv' OR {sql_first_position('names', ('DESC',))} IS NULL
UNION ALL
SELECT file_id, archive_id, member_path, 'archive_not_selected'
FROM f WHERE header IS NOT NULL AND lower(member_path) LIKE '%.csv'
  AND {sql_first_position('names', ('DESC',))} IS NOT NULL
  AND file_id NOT IN (SELECT file_id FROM sel)
"""

OVERLONG_LINE_COUNTS_SQL = f"""
WITH lf AS ({LEDGER_FILES_SQL})
SELECT l.file_id, COUNT(*) AS dropped_lines
FROM ledger_lines l JOIN lf ON l.file_id = lf.file_id
WHERE len(l.fields) > len(lf.names)
GROUP BY l.file_id
"""

VALIDATION_SUMMARY_SQL = f"""
SELECT file_id, status, COUNT(*) AS lines FROM ({VALIDATE_LEDGER_LINES_SQL}) GROUP BY file_id, status
"""

LINE_PERIODS_SQL = f"""
WITH p AS ({DERIVE_PERIOD_FROM_FILE_SQL}),
lf AS (
  SELECT lf.*, list_position(lf.names, 'DATA') AS date_pos,
         {sql_first_position('lf.names', ('REG', 'CD_OPS'))} AS reg_pos,
         {sql_first_position('lf.names', ('SALDO', 'VALOR'))} AS amount_pos,
         p.year AS file_year, p.quarter AS file_quarter
  FROM ({LEDGER_FILES_SQL}) lf LEFT JOIN p ON p.file_id = lf.file_id),
d AS (
  SELECT l.file_id, l.line_no, l.fields[lf.date_pos] AS date_text, lf.file_year, lf.file_quarter,
         l.fields[lf.reg_pos] AS registration, {sql_parse_amount('l.fields[lf.amount_pos]')} AS amount,
         COALESCE(
           CASE WHEN regexp_matches(l.fields[lf.date_pos], '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
                THEN CAST(try_strptime(l.fields[lf.date_pos], '%Y-%m-%d') AS DATE) END,
           CASE WHEN regexp_matches(l.fields[lf.date_pos], '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$')
                THEN CAST(try_strptime(l.fields[lf.date_pos], '%d/%m/%Y') AS DATE) END) AS dt
  FROM ledger_lines l JOIN lf ON l.file_id = lf.file_id
  WHERE lf.date_pos IS NOT NULL AND len(l.fields) <= len(lf.names)),
g AS (
  SELECT *, CAST(year(dt) AS INTEGER) AS data_year,
         CASE WHEN dt IS NOT NULL THEN CAST(quarter(dt) AS VARCHAR) || 'T' END AS data_quarter,
         (file_year * 4 + CAST(substr(file_quarter, 1, 1) AS INTEGER) - 1)
           - (year(dt) * 4 + quarter(dt) - 1) AS gap
  FROM d)
SELECT file_id, line_no, date_text, data_year, data_quarter, file_year, file_quarter,
       CASE WHEN file_year IS NULL THEN 'no_file_period' WHEN dt IS NULL THEN 'no_date'
            WHEN gap = 0 THEN 'same' WHEN gap = 1 THEN 'previous' ELSE 'other' END AS relation,
       registration, amount
FROM g
"""

RESTATED_LINES_REPORT_SQL = f"""
SELECT {sql_coerce_id('registration')} AS operator_id, file_year, file_quarter, COUNT(*) AS lines,
       CAST(SUM(amount) AS DECIMAL(38,2)) AS total
FROM ({LINE_PERIODS_SQL}) WHERE relation = 'previous'
GROUP BY ALL
"""

CLAIMS_BY_ACCOUNT_CODE_SQL = f"""
WITH p AS ({DERIVE_PERIOD_FROM_FILE_SQL}),
lf AS (
  SELECT lf.*, p.year, p.quarter,
         {sql_first_position('lf.names', ('CD_CONTA',))} AS acct_pos,
         {sql_first_position('lf.names', ('DESC',))} AS desc_pos,
         {sql_first_position('lf.names', ('SALDO', 'VALOR'))} AS amount_pos
  FROM ({LEDGER_FILES_SQL}) lf JOIN p ON p.file_id = lf.file_id
  WHERE p.year IS NOT NULL)
SELECT l.fields[lf.acct_pos] AS account_code, lf.year, lf.quarter, COUNT(*) AS lines,
       CAST(SUM({sql_parse_amount('l.fields[lf.amount_pos]')}) AS DECIMAL(38,2)) AS total
FROM ledger_lines l JOIN lf ON l.file_id = lf.file_id
WHERE lf.acct_pos IS NOT NULL AND lf.desc_pos IS NOT NULL AND len(l.fields) <= len(lf.names)
  AND {sql_is_claim('l.fields[lf.desc_pos]')}
GROUP BY ALL
"""

LOAD_DATED_WAREHOUSE_SQL = f"""
WITH p AS ({DERIVE_PERIOD_FROM_FILE_SQL})
SELECT {sql_coerce_id('c.registration')} AS operator_id, p.year, p.quarter, c.amount,
       'DESPESA ASSISTENCIAL' AS description, c.source_file
FROM ({CONSOLIDATE_SQL}) c LEFT JOIN p ON p.file_id = c.file_id
"""

RELOAD_QUARTER_SQL = f"""
WITH n AS (SELECT * FROM ({LOAD_DATED_WAREHOUSE_SQL}) WHERE year = 2023 AND quarter = '3T')
SELECT * FROM n
UNION ALL
SELECT operator_id, year, quarter, amount, description, source_file FROM claim_expenses
WHERE NOT coalesce(year = 2023 AND quarter = '3T', false) OR (SELECT COUNT(*) FROM n) = 0
"""
