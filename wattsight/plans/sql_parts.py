"""Fragments of SQL (DuckDB dialect) shared by the statements that restate job results."""

from wattsight.functions.faults import MEASURES

# Split hash: first 8 hex digits of md5('42:' || row_id) read unsigned.
SPLIT_HASH_SQL = "CAST(('0x' || substr(md5('42:' || CAST(row_id AS VARCHAR)), 1, 8)) AS BIGINT)"
DECIMAL_RE_SQL = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
TOD_RE_SQL = r"'^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$'"


def trim_sql(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def mbps_sql(x: str) -> str:
    s = trim_sql(x)
    k = f"replace({s}, ' Kbps', '')"
    m = f"replace({s}, ' Mbps', '')"
    return (
        f"(CASE WHEN {s} LIKE '%Kbps%' THEN (CASE WHEN regexp_matches({k}, {DECIMAL_RE_SQL}) THEN CAST({k} AS DOUBLE) / 1000 END) "
        f"WHEN {s} LIKE '%Mbps%' THEN (CASE WHEN regexp_matches({m}, {DECIMAL_RE_SQL}) THEN CAST({m} AS DOUBLE) END) END)"
    )


def tod_ok_sql(x: str) -> str:
    parts = [f"CAST(NULLIF(regexp_extract({x}, {TOD_RE_SQL}, {i}), '') AS INT)" for i in (1, 2, 3)]
    return f"(regexp_matches({x}, {TOD_RE_SQL}) AND {parts[0]} < 24 AND {parts[1]} < 60 AND {parts[2]} < 60)"


def tod_seconds_sql(x: str) -> str:
    parts = [f"CAST(NULLIF(regexp_extract({x}, {TOD_RE_SQL}, {i}), '') AS INT)" for i in (1, 2, 3)]
    return f"(CASE WHEN {tod_ok_sql(x)} THEN {parts[0]} * 3600 + {parts[1]} * 60 + {parts[2]} END)"


def tod_format_sql(x: str) -> str:
    parts = [f"CAST(NULLIF(regexp_extract({x}, {TOD_RE_SQL}, {i}), '') AS INT)" for i in (1, 2, 3)]
    return f"(CASE WHEN {tod_ok_sql(x)} THEN printf('%02d:%02d:%02d', {parts[0]}, {parts[1]}, {parts[2]}) END)"


def nan_null_sql(x: str) -> str:
    return f"(CASE WHEN (CAST({x} AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE {x} END)"




def rule_sql(r: str = "voltage_R", y: str = "voltage_Y", b: str = "voltage_B") -> str:
    """The threshold rule in SQL; NaN and NULL compare false."""
    def v(c):
        return f"(CASE WHEN (CAST({c} AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE {c} END)"
    lo = lambda c: f"coalesce({v(c)} < 50, false)"
    hi = lambda c: f"coalesce({v(c)} > 210, false)"
    return (
        f"CAST(CASE WHEN {lo(r)} AND {hi(y)} AND {hi(b)} THEN 1 WHEN {lo(r)} AND {lo(y)} AND {hi(b)} THEN 2 "
        f"WHEN {lo(r)} AND {lo(y)} AND {lo(b)} THEN 3 ELSE 0 END AS INT)"
    )



def network_sql(inputs: str, key: str) -> str:
    """The deployed scaler and network in SQL over a relation ``inputs(key, <eight measures>)``.

    Gives ``key, probabilities, predicted``.
    """
    unpivot = " UNION ALL ".join(f"SELECT {key} AS id, {i} AS unit, {m} AS v FROM ({inputs})" for i, m in enumerate(MEASURES))
    layers = []
    prev = "x0"
    for layer in (1, 2, 3, 4):
        act = "greatest(z, 0)" if layer < 4 else "z"
        layers.append(
            f"""z{layer} AS (SELECT h.id, w.unit, sum(w.weight * h.v) + any_value(b.weight) AS z
              FROM {prev} h JOIN (SELECT DISTINCT * FROM fault_model) w ON w.layer = {layer} AND w.in_unit = h.unit
              JOIN (SELECT DISTINCT * FROM fault_model) b ON b.layer = {layer} AND b.in_unit = -1 AND b.unit = w.unit
              GROUP BY h.id, w.unit),
            x{layer} AS (SELECT id, unit, {act} AS v FROM z{layer})"""
        )
        prev = f"x{layer}"
    return f"""
    WITH raw AS ({unpivot}),
    x0 AS (SELECT r.id, r.unit, (r.v - s.min_value) / (CASE WHEN s.max_value = s.min_value THEN 1 ELSE s.max_value - s.min_value END) AS v
           FROM raw r JOIN fault_scaler s ON s.position = r.unit),
    {', '.join(layers)},
    ex AS (SELECT id, unit, exp(v - max(v) OVER (PARTITION BY id)) AS e FROM x4),
    sm AS (SELECT id, unit, e / sum(e) OVER (PARTITION BY id) AS p FROM ex),
    pr AS (SELECT id, list(p ORDER BY unit) AS probabilities FROM sm GROUP BY id)
    SELECT id AS {key}, probabilities, CAST(list_position(probabilities, list_max(probabilities)) - 1 AS INT) AS predicted FROM pr
    """


