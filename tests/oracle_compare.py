"""DuckDB comparisons for the tests: run SQL over the landed tables and compare row multisets."""

import math

TABLES = ["readings", "sensor_messages", "text_lines", "url_log", "score_lines", "tuple_lines",
          "page_edits", "profile_updates", "books"]


def duck(sf_dir, sql):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    return cols, rows


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict(recursive=False).values())
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def assert_same(df, sf_dir, sql):
    cols, expected = duck(sf_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of(df)
    exp = sorted((tuple(_norm(x) for x in r) for r in expected), key=repr)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert g == e, (g, e)
