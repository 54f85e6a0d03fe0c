"""Reference SQL (DuckDB dialect) for the sale jobs, over views named after
the tables. Each constant states in plain SQL what one job returns; the tests
run it next to the Spark job and compare the results.

Jobs whose output is partly open (the quarantine reasons, the LOESS band,
approximate sketches, report texts) have no entry here and are tested by
their properties instead.
"""

from __future__ import annotations

from effectlab.schema import CSV_HEADER, NESTED_FACTORS, SALE_FIELDS, SHRUNK_FACTORS

_WHOLE = "'[+-]?[0-9]+'"
_DECIMAL = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _int(col: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({col}), {_WHOLE}) THEN TRY_CAST(trim({col}) AS INTEGER) END"


def _typed_select(key: str) -> str:
    return f"""SELECT {key},
      {_int('borough')} AS borough,
      trim(building_class_category) AS building,
      {_int('zip_code')} AS zipcode,
      {_int('residential_units')} AS residential,
      {_int('commercial_units')} AS commercial,
      {_int('year_built')} AS year_built,
      {_int('tax_class_at_time_of_sale')} AS tax_class,
      trim(building_class_at_time_of_sale) AS building_class,
      CAST(try_strptime(substr(trim(sale_date), 1, 10), '%Y-%m-%d') AS DATE) AS sale_date,
      CASE WHEN regexp_full_match(trim(sale_price), {_DECIMAL}) THEN TRY_CAST(trim(sale_price) AS DOUBLE) END
        AS sale_price,
      trim(sale_price) AS price_text,
      CASE WHEN regexp_full_match(trim(sale_date), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                AND CAST(substr(trim(sale_date), 12, 2) AS INTEGER) < 24
                AND CAST(substr(trim(sale_date), 15, 2) AS INTEGER) < 60
                AND CAST(substr(trim(sale_date), 18, 2) AS INTEGER) < 60
           THEN CAST(substr(trim(sale_date), 12, 2) AS INTEGER) * 3600
              + CAST(substr(trim(sale_date), 15, 2) AS INTEGER) * 60
              + CAST(substr(trim(sale_date), 18, 2) AS INTEGER)
           ELSE 0 END AS sale_seconds"""


_CLEAN_COLS = (
    "borough, building, zipcode, residential, commercial, year_built, tax_class, building_class, "
    "sale_date, sale_price, year_month"
)
_YEAR_MONTH = (
    "CASE WHEN sale_date IS NOT NULL THEN CAST(year(sale_date) AS VARCHAR) || '-' "
    "|| CAST(month(sale_date) AS VARCHAR) END AS year_month"
)

# Typed rows of sale_records and the clean rows C.
_CLEAN_CTE = f"""typed AS (
    {_typed_select('record_id AS sale_id')}
    FROM sale_records
),
clean AS (
    SELECT *, {_YEAR_MONTH} FROM typed
    WHERE sale_price > 1000 AND zipcode IS NOT NULL AND zipcode <> 0
)"""

# The stratified holdout: distinct quartiles above the minimum as cut points,
# right-closed strata, the first ceil(0.1 n) rows by md5('1:' || sale_id).
_SPLIT_CTE = f"""{_CLEAN_CTE},
qs AS (
    SELECT quantile_cont(sale_price, 0.25) AS q1, quantile_cont(sale_price, 0.5) AS q2,
           quantile_cont(sale_price, 0.75) AS q3, min(sale_price) AS mn
    FROM clean
),
strata AS (
    SELECT c.*,
      CAST(1 + CASE WHEN q1 > mn AND sale_price > q1 THEN 1 ELSE 0 END
         + CASE WHEN q2 > mn AND q2 <> q1 AND sale_price > q2 THEN 1 ELSE 0 END
         + CASE WHEN q3 > mn AND q3 <> q2 AND q3 <> q1 AND sale_price > q3 THEN 1 ELSE 0 END AS INTEGER) AS stratum
    FROM clean c, qs
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY md5('1:' || CAST(sale_id AS VARCHAR)), sale_id) AS rn,
           count(*) OVER (PARTITION BY stratum) AS stratum_n
    FROM strata
),
split AS (
    SELECT *, rn <= ceil(CAST(0.1 AS DOUBLE) * stratum_n) AS is_validation FROM ranked
),
train AS (SELECT * FROM split WHERE NOT is_validation),
valid AS (SELECT * FROM split WHERE is_validation),
mu AS (SELECT avg(sale_price) AS mu FROM train)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


CLEAN_SALES_SQL = _with(_CLEAN_CTE) + f"SELECT sale_id, {_CLEAN_COLS} FROM clean"

CLEAN_SALES_TEXT_COMPARE_SQL = (
    f"WITH typed AS ({_typed_select('record_id AS sale_id')} FROM sale_records)\n"
    f"SELECT sale_id, borough, building, zipcode, residential, commercial, year_built, tax_class, building_class,\n"
    f"  sale_date, sale_price, {_YEAR_MONTH}\n"
    "FROM typed WHERE price_text > '1000' AND zipcode IS NOT NULL AND zipcode <> 0"
)

STRATIFIED_SPLIT_SQL = _with(_SPLIT_CTE) + "SELECT sale_id, stratum, is_validation FROM split"

STRATUM_SUMMARY_SQL = _with(_SPLIT_CTE) + (
    "SELECT stratum, count(*) AS n, CAST(count(*) FILTER (WHERE is_validation) AS BIGINT) AS n_validation,\n"
    "  min(sale_price) AS min_price, max(sale_price) AS max_price FROM split GROUP BY stratum"
)

SALES_INGEST_SQL = _with(_SPLIT_CTE) + f"SELECT sale_id, {_CLEAN_COLS}, is_validation FROM split"

HEAD_ROWS_SQL = _with(_SPLIT_CTE) + f"SELECT sale_id, {_CLEAN_COLS} FROM train ORDER BY sale_id LIMIT 10"

TABLE_SHAPE_SQL = _with(_SPLIT_CTE) + "SELECT count(*) AS n_rows, 12 AS n_columns FROM train"

DISTINCT_ZIPCODES_SQL = _with(_SPLIT_CTE) + "SELECT DISTINCT zipcode FROM train"

DISTINCT_ZIPCODE_COUNT_SQL = _with(_SPLIT_CTE) + "SELECT count(DISTINCT zipcode) AS n_zipcodes FROM train"


def _summary_sql() -> str:
    parts = []
    numbers = ["borough", "zipcode", "residential", "commercial", "year_built", "tax_class", "sale_price"]
    order = ["borough", "building", "zipcode", "residential", "commercial", "year_built", "tax_class",
             "building_class", "sale_date", "sale_price"]
    for c in order:
        if c in numbers or c == "sale_date":
            kind = "date" if c == "sale_date" else "number"
            v = "CAST(date_diff('day', DATE '1970-01-01', sale_date) AS DOUBLE)" if c == "sale_date" else f"CAST({c} AS DOUBLE)"
            parts.append(
                f"SELECT '{c}' AS \"column\", '{kind}' AS kind, count(*) AS n, count(*) - count({c}) AS n_missing,\n"
                f"  min({v}) AS min, quantile_cont({v}, 0.25) AS q1, quantile_cont({v}, 0.5) AS median,\n"
                f"  avg({v}) AS mean, quantile_cont({v}, 0.75) AS q3, max({v}) AS max FROM train"
            )
        else:
            parts.append(
                f"SELECT '{c}' AS \"column\", 'text' AS kind, count(*) AS n, count(*) - count({c}) AS n_missing,\n"
                "  CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median,\n"
                "  CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS q3, CAST(NULL AS DOUBLE) AS max FROM train"
            )
    return _with(_SPLIT_CTE) + "\nUNION ALL\n".join(parts)


COLUMN_SUMMARY_SQL = _summary_sql()


def _points_cte(group: str, bound: int) -> str:
    return f"""points AS (
    SELECT sale_price, sale_price / 1000000.0 AS price_millions,
           CAST(arg_min_null({group}, sale_id) AS VARCHAR) AS label
    FROM train WHERE sale_price < {bound} GROUP BY sale_price
)"""


DISTINCT_PRICE_LABELS_SQL = _with(_SPLIT_CTE, _points_cte("year_month", 100_000_000)) + "SELECT * FROM points"


def _means(key: str, where: str = "TRUE", scale: str = "1000000.0", name: str = "price_millions", having: str = "") -> str:
    return _with(_SPLIT_CTE) + (
        f"SELECT {key}, count(*) AS n, avg(sale_price) / {scale} AS {name} FROM train WHERE {where} GROUP BY {key} {having}"
    )


YEAR_BUILT_PRICE_MEANS_SQL = _means("year_built", "year_built > 1800")
RESIDENTIAL_UNIT_PRICE_MEANS_SQL = _means("residential", "sale_price < 10000000 AND residential < 1000")
COMMERCIAL_UNIT_PRICE_MEANS_SQL = _means("commercial", "sale_price < 10000000 AND commercial < 1000")
BUILDING_PRICE_MEANS_SQL = _means("building", scale="1.0", name="mean_price")
ZIPCODE_PRICE_MEANS_SQL = _means("zipcode", scale="1.0", name="mean_price")
COMMERCIAL_PRICE_MEANS_MIN_ROWS_SQL = _means("commercial", scale="1.0", name="mean_price", having="HAVING count(*) >= 10")

BOROUGH_EFFECTS_SQL = _with(_SPLIT_CTE) + (
    "SELECT borough, count(*) AS n, avg(sale_price - mu) AS effect FROM train, mu GROUP BY borough"
)

# Nearest Sunday: day number plus three and a half days, floored to a Sunday
# (day 3 after 1970-01-01 was a Sunday).
WEEKLY_MEAN_SQL = _with(
    _SPLIT_CTE,
    """wk AS (
    SELECT sale_price,
      date_diff('day', DATE '1970-01-01', sale_date) + CAST(floor((sale_seconds + 302400) / 86400.0) AS BIGINT) AS shifted
    FROM train
)""",
) + (
    "SELECT CAST(DATE '1970-01-01' + CAST(shifted - ((shifted - 3) % 7 + 7) % 7 AS INTEGER) AS DATE) AS week,\n"
    "  count(*) AS n, avg(sale_price) / 1000000.0 AS price_millions FROM wk GROUP BY 1"
)


def _hist_width(facet: str | None) -> str:
    f = f"{facet}, " if facet else ""
    fsel = f"f.{facet}, " if facet else ""
    facets = f"(SELECT DISTINCT {facet} FROM h)" if facet else "(SELECT 1 AS one)"
    join_f = f"c.{facet} IS NOT DISTINCT FROM f.{facet} AND " if facet else ""
    return _with(
        _SPLIT_CTE,
        f"""h AS (
    SELECT {f}CAST(ceil(sale_price / 1000000.0 / 0.5 - 0.5) AS BIGINT) AS j FROM train WHERE sale_price < 10000000
),
c AS (SELECT {f}j, count(*) AS cnt FROM h GROUP BY {f}j),
b AS (SELECT min(j) AS lo, max(j) AS hi FROM h)""",
    ) + (
        f"SELECT {fsel}CAST(g.j AS BIGINT) AS bin_index, g.j * 0.5 AS bin_center, CAST(coalesce(c.cnt, 0) AS BIGINT) AS count\n"
        f"FROM {facets} f CROSS JOIN (SELECT unnest(range(lo, hi + 1)) AS j FROM b WHERE lo IS NOT NULL) g\n"
        f"LEFT JOIN c ON {join_f}c.j = g.j"
    )


PRICE_HISTOGRAM_SQL = _hist_width(None)
PRICE_HISTOGRAM_BY_BOROUGH_SQL = _hist_width("borough")
PRICE_HISTOGRAM_BY_TAX_CLASS_SQL = _hist_width("tax_class")


def _hist_bins(values_cte: str, k: int) -> str:
    return _with(
        _SPLIT_CTE,
        values_cte,
        f"""st AS (SELECT min(v) AS lo, max(v) AS hi, count(v) AS n FROM vals),
w AS (SELECT (hi - lo) / {k - 1} AS w FROM st WHERE n > 0 AND hi > lo),
c AS (SELECT CAST(ceil(v / w - 0.5) AS BIGINT) AS j, count(*) AS cnt FROM vals, w GROUP BY 1),
b AS (SELECT min(j) AS lo, max(j) AS hi FROM c)""",
    ) + (
        "SELECT CAST(g.j AS BIGINT) AS bin_index, g.j * w.w AS bin_center, CAST(coalesce(c.cnt, 0) AS BIGINT) AS count\n"
        "FROM (SELECT unnest(range(lo, hi + 1)) AS j FROM b WHERE lo IS NOT NULL) g CROSS JOIN w LEFT JOIN c ON c.j = g.j\n"
        "UNION ALL SELECT 0, lo, n FROM st WHERE n > 0 AND hi = lo"
    )


BOROUGH_EFFECT_HISTOGRAM_SQL = _hist_bins(
    "vals AS (SELECT avg(sale_price - mu) AS v FROM train, mu GROUP BY borough)", 10
)
COMMERCIAL_MEAN_HISTOGRAM_SQL = _hist_bins(
    "g0 AS (SELECT avg(sale_price) AS v FROM train GROUP BY commercial),\n"
    "vals AS (SELECT v FROM g0 WHERE (SELECT count(*) FROM g0) >= 10)",
    30,
)
BUILDING_MEAN_HISTOGRAM_SQL = _hist_bins(
    "g0 AS (SELECT avg(sale_price) AS v FROM train GROUP BY building),\n"
    "vals AS (SELECT v FROM g0 WHERE (SELECT count(*) FROM g0) >= 10)",
    30,
)
ZIPCODE_MEAN_HISTOGRAM_SQL = _hist_bins("vals AS (SELECT avg(sale_price) AS v FROM train GROUP BY zipcode)", 3)


def _box_ctes(group: str, bound: int) -> str:
    return _points_cte(group, bound) + """,
qb AS (
    SELECT label, count(*) AS n, quantile_cont(price_millions, 0.25) AS q1, quantile_cont(price_millions, 0.5) AS median,
           quantile_cont(price_millions, 0.75) AS q3
    FROM points GROUP BY label
),
fb AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo_f, q3 + 1.5 * (q3 - q1) AS hi_f FROM qb)"""


def _boxes(group: str, bound: int) -> str:
    return _with(_SPLIT_CTE, _box_ctes(group, bound)) + (
        "SELECT f.label, f.n, f.q1, f.median, f.q3,\n"
        "  least(f.q1, min(p.price_millions) FILTER (WHERE p.price_millions >= f.lo_f)) AS lower,\n"
        "  greatest(f.q3, max(p.price_millions) FILTER (WHERE p.price_millions <= f.hi_f)) AS upper,\n"
        "  count(*) FILTER (WHERE p.price_millions < f.lo_f OR p.price_millions > f.hi_f) AS n_outliers\n"
        "FROM fb f JOIN points p ON p.label IS NOT DISTINCT FROM f.label\n"
        "GROUP BY f.label, f.n, f.q1, f.median, f.q3"
    )


def _outliers(group: str, bound: int) -> str:
    return _with(_SPLIT_CTE, _box_ctes(group, bound)) + (
        "SELECT p.sale_price, p.label, p.price_millions FROM points p JOIN fb f ON p.label IS NOT DISTINCT FROM f.label\n"
        "WHERE p.price_millions < f.lo_f OR p.price_millions > f.hi_f"
    )


MONTHLY_PRICE_BOXES_SQL = _boxes("year_month", 100_000_000)
BOROUGH_PRICE_BOXES_SQL = _boxes("borough", 100_000_000)
ZIPCODE_PRICE_BOXES_SQL = _boxes("zipcode", 100_000_000)
BUILDING_CLASS_PRICE_BOXES_SQL = _boxes("building_class", 10_000_000)
MONTHLY_PRICE_OUTLIERS_SQL = _outliers("year_month", 100_000_000)
BOROUGH_PRICE_OUTLIERS_SQL = _outliers("borough", 100_000_000)
ZIPCODE_PRICE_OUTLIERS_SQL = _outliers("zipcode", 100_000_000)
BUILDING_CLASS_PRICE_OUTLIERS_SQL = _outliers("building_class", 10_000_000)


def _effects_ctes(factors: list[str], grid: str, prefix: str) -> str:
    """Sequential shrunk effects, row by row, at every lam of ``grid``."""
    ctes = [f"{prefix}grid AS ({grid})"]
    prev_sum = "0"
    prev_joins = ""
    for i, f in enumerate(factors):
        ctes.append(
            f"""{prefix}e{i} AS (
    SELECT g.lam, t.{f} AS lvl, count(*) AS n, sum(t.sale_price - mu.mu - ({prev_sum})) / (count(*) + g.lam) AS e
    FROM train t CROSS JOIN mu CROSS JOIN {prefix}grid g{prev_joins}
    GROUP BY g.lam, t.{f}
)"""
        )
        prev_joins += f"\n    JOIN {prefix}e{i} ON {prefix}e{i}.lam = g.lam AND {prefix}e{i}.lvl IS NOT DISTINCT FROM t.{f}"
        prev_sum = prev_sum + f" + {prefix}e{i}.e"
    return ",\n".join(ctes)


def _scored(factors: list[str], prefix: str, rows: str = "valid", key: str = "v.sale_id", name: str | None = None) -> str:
    """Rows of ``rows`` scored at every lam with the effects ``<prefix>e<i>``."""
    joins = "".join(
        f"\n    LEFT JOIN {prefix}e{i} ON {prefix}e{i}.lam = g.lam AND {prefix}e{i}.lvl IS NOT DISTINCT FROM v.{f}"
        for i, f in enumerate(factors)
    )
    zero = " + ".join(["mu.mu"] + [f"coalesce({prefix}e{i}.e, 0)" for i in range(len(factors))])
    strict = " + ".join(["mu.mu"] + [f"{prefix}e{i}.e" for i in range(len(factors))])
    unseen = " OR ".join([f"{prefix}e{i}.e IS NULL" for i in range(len(factors))]) or "FALSE"
    return f"""{name or prefix + 'scored'} AS (
    SELECT g.lam, {key}, v.sale_price, {zero} AS pred, {strict} AS pred_strict, {unseen} AS unseen
    FROM {rows} v CROSS JOIN mu CROSS JOIN {prefix}grid g{joins}
)"""


def _model_rmse_sql(k: int) -> str:
    factors = NESTED_FACTORS[:k]
    ctes = [_SPLIT_CTE]
    if factors:
        ctes.append(_effects_ctes(factors, "SELECT CAST(0 AS DOUBLE) AS lam", "m_"))
    else:
        ctes.append("m_grid AS (SELECT CAST(0 AS DOUBLE) AS lam)")
    ctes.append(_scored(factors, "m_"))
    return _with(*ctes) + (
        "SELECT sqrt(avg(power(sale_price - pred, 2))) AS rmse, count(*) AS n,\n"
        "  CAST(count(*) FILTER (WHERE unseen) AS BIGINT) AS n_unseen FROM m_scored"
    )


MODEL_MEAN_SQL = _model_rmse_sql(0)
MODEL_ONE_EFFECT_SQL = _model_rmse_sql(1)
MODEL_TWO_EFFECTS_SQL = _model_rmse_sql(2)
MODEL_THREE_EFFECTS_SQL = _model_rmse_sql(3)
MODEL_FOUR_EFFECTS_SQL = _model_rmse_sql(4)


def _effect_table_sql(factors: list[str], grid: str, ctes_extra: list[str] | None = None, lam_filter: str = "") -> str:
    body = _effects_ctes(factors, grid, "t_")
    union = "\nUNION ALL\n".join(
        f"SELECT '{f}' AS factor, CAST(lvl AS VARCHAR) AS level, n, e AS effect FROM t_e{i} {lam_filter}"
        for i, f in enumerate(factors)
    )
    return _with(_SPLIT_CTE, *(ctes_extra or []), body) + union


FOUR_EFFECTS_TABLE_SQL = _effect_table_sql(NESTED_FACTORS, "SELECT CAST(0 AS DOUBLE) AS lam")

_GRID = "SELECT CAST(unnest(range(0, 50001, 250)) AS DOUBLE) AS lam"

_SWEEP_CTES = [
    _SPLIT_CTE,
    _effects_ctes(SHRUNK_FACTORS, _GRID, "s_"),
    _scored(SHRUNK_FACTORS, "s_"),
    """curve AS (
    SELECT lam AS "lambda", sqrt(avg(power(sale_price - pred, 2))) AS rmse,
           CASE WHEN count(*) FILTER (WHERE pred_strict IS NULL) > 0 THEN NULL
                ELSE sqrt(avg(power(sale_price - pred_strict, 2))) END AS rmse_strict
    FROM s_scored GROUP BY lam
)""",
    """best AS (SELECT "lambda", rmse FROM curve WHERE rmse IS NOT NULL ORDER BY rmse, "lambda" LIMIT 1)""",
]

LAMBDA_SWEEP_SQL = _with(*_SWEEP_CTES) + 'SELECT "lambda", rmse FROM curve'
BEST_LAMBDA_SQL = _with(*_SWEEP_CTES) + 'SELECT "lambda", rmse FROM best'
REGULARIZED_EFFECTS_SQL = _with(*_SWEEP_CTES) + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS factor, CAST(lvl AS VARCHAR) AS level, n, e AS effect FROM s_e{i} WHERE lam = (SELECT \"lambda\" FROM best)"
    for i, f in enumerate(SHRUNK_FACTORS)
)
PREDICT_EFFECTS_SQL = _with(*_SWEEP_CTES) + (
    "SELECT sale_id, pred AS prediction, unseen FROM s_scored WHERE lam = (SELECT \"lambda\" FROM best)"
)

_NESTED_CTES = [
    _effects_ctes(NESTED_FACTORS, "SELECT CAST(0 AS DOUBLE) AS lam", "m_"),
    _scored(NESTED_FACTORS, "m_"),
]


def _nested_rmse_expr(k: int, strict: bool) -> str:
    pred = " + ".join(["mu"] + [f"e{i}" for i in range(k)])
    if not strict:
        pred = " + ".join(["mu"] + [f"coalesce(e{i}, 0)" for i in range(k)])
        return f"(SELECT sqrt(avg(power(sale_price - ({pred}), 2))) FROM nested_rows)"
    return (
        f"(SELECT CASE WHEN count(*) FILTER (WHERE ({pred}) IS NULL) > 0 THEN NULL "
        f"ELSE sqrt(avg(power(sale_price - ({pred}), 2))) END FROM nested_rows)"
    )


_NESTED_ROWS = """nested_rows AS (
    SELECT v.sale_price, mu.mu AS mu, m_e0.e AS e0, m_e1.e AS e1, m_e2.e AS e2, m_e3.e AS e3
    FROM valid v CROSS JOIN mu
    LEFT JOIN m_e0 ON m_e0.lvl IS NOT DISTINCT FROM v.borough
    LEFT JOIN m_e1 ON m_e1.lvl IS NOT DISTINCT FROM v.commercial
    LEFT JOIN m_e2 ON m_e2.lvl IS NOT DISTINCT FROM v.building
    LEFT JOIN m_e3 ON m_e3.lvl IS NOT DISTINCT FROM v.zipcode
)"""

# Leaderboard labels, in build order (the report's wording).
_METHODS = [
    "Just the average",
    "BOROUGH Effect Model",
    "BOROUGH & COMMERCIAL Effects Model",
    "BOROUGH & COMMERCIAL & BUILDING CLASS Effects Model",
    "BOROUGH & COMMERCIAL & BUILDING CLASS & ZIPCODE Effects Model",
    "Regularized BOROUGH & COMMERCIAL & BUILDING CLASS & ZIPCODE Effects Model",
]


def _board(strict: bool) -> str:
    rows = [
        f"SELECT {k + 1} AS step, '{_METHODS[k]}' AS method, {_nested_rmse_expr(k, strict)} AS rmse" for k in range(5)
    ]
    final = (
        "(SELECT min(rmse_strict) FROM curve)" if strict else "(SELECT rmse FROM best)"
    )
    rows.append(f"SELECT 6 AS step, '{_METHODS[5]}' AS method, {final} AS rmse")
    return "\nUNION ALL\n".join(rows)


MODEL_COMPARISON_SQL = _with(*_SWEEP_CTES, *_NESTED_CTES, _NESTED_ROWS, f"board AS ({_board(False)})") + (
    "SELECT CAST(step AS INTEGER) AS step, method, rmse,\n"
    "  CASE WHEN b1.base IS NULL OR b1.base = 0 OR rmse IS NULL THEN NULL ELSE round((1 - rmse / b1.base) * 100, 2) END\n"
    "    AS improvement_pct\n"
    "FROM board CROSS JOIN (SELECT rmse AS base FROM board WHERE step = 1) b1"
)

LEADERBOARD_STRICT_UNSEEN_SQL = _with(*_SWEEP_CTES, *_NESTED_CTES, _NESTED_ROWS) + (
    "SELECT CAST(step AS INTEGER) AS step, method, rmse FROM (" + _board(True) + ")"
)

EFFECT_ORDER_COMPARISON_SQL = _with(*_SWEEP_CTES, *_NESTED_CTES) + (
    f"SELECT '{','.join(NESTED_FACTORS)}' AS factor_order, sqrt(avg(power(sale_price - pred, 2))) AS rmse,\n"
    "  CAST(count(*) FILTER (WHERE unseen) AS BIGINT) AS n_unseen FROM m_scored\n"
    f"UNION ALL SELECT '{','.join(SHRUNK_FACTORS)}', (SELECT rmse FROM curve WHERE \"lambda\" = 0),\n"
    "  (SELECT CAST(count(*) FILTER (WHERE unseen) AS BIGINT) FROM m_scored)"
)

VALIDATION_UNSEEN_LEVELS_SQL = _with(_SPLIT_CTE) + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS factor, CAST(v.{f} AS VARCHAR) AS level, count(*) AS n FROM valid v\n"
    f"WHERE NOT EXISTS (SELECT 1 FROM train t WHERE t.{f} IS NOT DISTINCT FROM v.{f}) GROUP BY v.{f}"
    for f in NESTED_FACTORS
)

REPEATED_SALE_GROUPS_SQL = (
    "SELECT min(record_id) AS first_record_id, count(*) AS n, min(received_at) AS first_received,\n"
    "  max(received_at) AS last_received FROM sale_records GROUP BY " + ", ".join(SALE_FIELDS) + " HAVING count(*) >= 2"
)

UNKNOWN_BUILDING_CLASSES_SQL = _with(_CLEAN_CTE) + (
    "SELECT building_class, count(*) AS n FROM clean c\n"
    "WHERE NOT EXISTS (SELECT 1 FROM building_classes b WHERE b.building_class = c.building_class)\n"
    "GROUP BY building_class"
)

# CSV lines: the same tokenizer rules as the Spark parser, in RE2 syntax.
_Q = '"(?:[^"]|"")*"'
_U = '(?:[^",][^,]*)?'
_FIELD = f"(?:{_Q}|{_U})"
_LINE_OK = f"^{_FIELD}(?:,{_FIELD}){{20}}$"
_EXTRACT = f',({_Q}|[^",][^,]*|)'


def _sql_str(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_FEED_CTE = f"""lines AS (
    SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS text FROM sale_feed_lines
),
data AS (
    SELECT file_name, line_no, regexp_extract_all(',' || text, {_sql_str(_EXTRACT)}, 1) AS f
    FROM lines WHERE text <> {_sql_str(CSV_HEADER)} AND regexp_matches(text, {_sql_str(_LINE_OK)})
),
parsed AS (
    SELECT file_name, line_no,
    {", ".join(
        f"nullif(trim(CASE WHEN starts_with(f[{i + 1}], '\"') THEN replace(f[{i + 1}][2:-2], '\"\"', '\"') ELSE f[{i + 1}] END), '') AS {name}"
        for i, name in enumerate(SALE_FIELDS)
    )}
    FROM data
)"""

CSV_SCAN_SQL = _with(_FEED_CTE) + "SELECT * FROM parsed"

_FEED_CLEAN_CTE = f"""{_FEED_CTE},
ftyped AS (
    {_typed_select('file_name, line_no')}
    FROM parsed
),
fclean AS (
    SELECT *, {_YEAR_MONTH} FROM ftyped WHERE sale_price > 1000 AND zipcode IS NOT NULL AND zipcode <> 0
)"""

SALES_CSV_INGEST_SQL = _with(_FEED_CLEAN_CTE) + f"SELECT file_name, line_no, {_CLEAN_COLS} FROM fclean"

SCORE_FEED_SALES_SQL = _with(
    *_SWEEP_CTES[:1],
    _FEED_CLEAN_CTE,
    *_SWEEP_CTES[1:],
    _scored(SHRUNK_FACTORS, "s_", rows="fclean", key="v.file_name, v.line_no", name="f_scored"),
) + "SELECT file_name, line_no, sale_price, pred AS prediction, unseen FROM f_scored WHERE lam = (SELECT \"lambda\" FROM best)"


# The five latest earlier sales of the same kind for each sale without a real price.
COMPARABLE_SALES_SQL = _with(_CLEAN_CTE, f"""known AS (
    SELECT min(sale_id) AS id, c.zipcode, c.building, c.sale_date, c.sale_price
    FROM clean c JOIN sale_records r ON r.record_id = c.sale_id
    GROUP BY c.zipcode, c.building, c.sale_date, c.sale_price, {', '.join(f'r.{f}' for f in SALE_FIELDS)}
),
fits AS (
    SELECT s.sale_id, k.id, k.sale_date, k.sale_price,
           row_number() OVER (PARTITION BY s.sale_id ORDER BY k.sale_date DESC, k.id) AS place
    FROM typed s JOIN known k ON k.zipcode = s.zipcode AND k.building = s.building AND k.sale_date < s.sale_date
    WHERE (s.sale_price IS NULL OR s.sale_price <= 1000) AND s.zipcode <> 0
)""") + """SELECT sale_id, CAST(place AS INTEGER) AS rank, id AS comparable_id, sale_date AS comparable_date,
       sale_price AS comparable_price
FROM fits WHERE place <= 5"""


def reference_sql() -> dict[str, str]:
    """Reference SQL per job name."""
    return {
        "clean_sales": CLEAN_SALES_SQL,
        "clean_sales_text_compare": CLEAN_SALES_TEXT_COMPARE_SQL,
        "stratified_split": STRATIFIED_SPLIT_SQL,
        "stratum_summary": STRATUM_SUMMARY_SQL,
        "sales_ingest": SALES_INGEST_SQL,
        "csv_scan": CSV_SCAN_SQL,
        "sales_csv_ingest": SALES_CSV_INGEST_SQL,
        "score_feed_sales": SCORE_FEED_SALES_SQL,
        "repeated_sale_groups": REPEATED_SALE_GROUPS_SQL,
        "unknown_building_classes": UNKNOWN_BUILDING_CLASSES_SQL,
        "validation_unseen_levels": VALIDATION_UNSEEN_LEVELS_SQL,
        "head_rows": HEAD_ROWS_SQL,
        "table_shape": TABLE_SHAPE_SQL,
        "distinct_zipcodes": DISTINCT_ZIPCODES_SQL,
        "distinct_zipcode_count": DISTINCT_ZIPCODE_COUNT_SQL,
        "column_summary": COLUMN_SUMMARY_SQL,
        "distinct_price_labels": DISTINCT_PRICE_LABELS_SQL,
        "year_built_price_means": YEAR_BUILT_PRICE_MEANS_SQL,
        "residential_unit_price_means": RESIDENTIAL_UNIT_PRICE_MEANS_SQL,
        "commercial_unit_price_means": COMMERCIAL_UNIT_PRICE_MEANS_SQL,
        "building_price_means": BUILDING_PRICE_MEANS_SQL,
        "zipcode_price_means": ZIPCODE_PRICE_MEANS_SQL,
        "commercial_price_means_min_rows": COMMERCIAL_PRICE_MEANS_MIN_ROWS_SQL,
        "borough_effects": BOROUGH_EFFECTS_SQL,
        "weekly_mean": WEEKLY_MEAN_SQL,
        "price_histogram": PRICE_HISTOGRAM_SQL,
        "price_histogram_by_borough": PRICE_HISTOGRAM_BY_BOROUGH_SQL,
        "price_histogram_by_tax_class": PRICE_HISTOGRAM_BY_TAX_CLASS_SQL,
        "borough_effect_histogram": BOROUGH_EFFECT_HISTOGRAM_SQL,
        "commercial_mean_histogram": COMMERCIAL_MEAN_HISTOGRAM_SQL,
        "building_mean_histogram": BUILDING_MEAN_HISTOGRAM_SQL,
        "zipcode_mean_histogram": ZIPCODE_MEAN_HISTOGRAM_SQL,
        "monthly_price_boxes": MONTHLY_PRICE_BOXES_SQL,
        "borough_price_boxes": BOROUGH_PRICE_BOXES_SQL,
        "zipcode_price_boxes": ZIPCODE_PRICE_BOXES_SQL,
        "building_class_price_boxes": BUILDING_CLASS_PRICE_BOXES_SQL,
        "monthly_price_outliers": MONTHLY_PRICE_OUTLIERS_SQL,
        "borough_price_outliers": BOROUGH_PRICE_OUTLIERS_SQL,
        "zipcode_price_outliers": ZIPCODE_PRICE_OUTLIERS_SQL,
        "building_class_price_outliers": BUILDING_CLASS_PRICE_OUTLIERS_SQL,
        "model_mean": MODEL_MEAN_SQL,
        "model_one_effect": MODEL_ONE_EFFECT_SQL,
        "model_two_effects": MODEL_TWO_EFFECTS_SQL,
        "model_three_effects": MODEL_THREE_EFFECTS_SQL,
        "model_four_effects": MODEL_FOUR_EFFECTS_SQL,
        "four_effects_table": FOUR_EFFECTS_TABLE_SQL,
        "lambda_sweep": LAMBDA_SWEEP_SQL,
        "best_lambda": BEST_LAMBDA_SQL,
        "regularized_effects": REGULARIZED_EFFECTS_SQL,
        "predict_effects": PREDICT_EFFECTS_SQL,
        "model_comparison": MODEL_COMPARISON_SQL,
        "leaderboard_strict_unseen": LEADERBOARD_STRICT_UNSEEN_SQL,
        "effect_order_comparison": EFFECT_ORDER_COMPARISON_SQL,
        "comparable_sales": COMPARABLE_SALES_SQL,
    }
