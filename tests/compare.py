"""Compare a Spark result with DuckDB rows as sorted, rounded text."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _spark_frame(df: DataFrame) -> pd.DataFrame:
    cols = []
    for name, dtype in df.dtypes:
        if dtype == "timestamp":
            cols.append(F.unix_micros(name).alias(name))
        elif dtype == "date":
            cols.append(F.col(name).cast("string").alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols).toPandas()


def _duck_frame(pdf: pd.DataFrame) -> pd.DataFrame:
    out = pdf.copy()
    for c in out.columns:
        dt = str(out[c].dtype)
        if dt.startswith("datetime64") and "UTC" in dt:
            out[c] = out[c].dt.tz_localize(None).astype("datetime64[us]").astype("int64")
        elif dt.startswith("datetime64"):
            out[c] = out[c].dt.strftime("%Y-%m-%d")
    return out


def _sorted(pdf: pd.DataFrame) -> pd.DataFrame:
    """Rows in a stable order: sort on text, with floats rounded coarsely for the key."""
    key = pd.DataFrame(index=pdf.index)
    for c in pdf.columns:
        if pdf[c].dtype.kind == "f":
            key[c] = (pdf[c].round(4) + 0.0).astype(str)
        else:
            key[c] = pdf[c].astype(str)
    order = key.sort_values(list(key.columns)).index
    return pdf.loc[order].reset_index(drop=True)


def assert_same(df: DataFrame, con, sql: str, tol: float = 1e-7) -> None:
    a = _spark_frame(df)
    b = _duck_frame(con.execute(sql).df())
    assert list(a.columns) == list(b.columns), (list(a.columns), list(b.columns))
    assert a.shape == b.shape, (a.shape, b.shape)
    a, b = _sorted(a), _sorted(b)
    for c in a.columns:
        x, y = a[c], b[c]
        if x.dtype.kind == "f" or y.dtype.kind == "f":
            xf, yf = pd.to_numeric(x).astype(float), pd.to_numeric(y).astype(float)
            both_null = xf.isna() & yf.isna()
            close = (xf - yf).abs() <= tol * (1 + yf.abs())
            bad = ~(both_null | close)
        else:
            bad = x.astype(str).replace({"None": "<NA>", "nan": "<NA>", "NaT": "<NA>"}) != y.astype(str).replace(
                {"None": "<NA>", "nan": "<NA>", "NaT": "<NA>"}
            )
        assert not bad.any(), (c, a[bad].head(5).to_string(), b[bad].head(5).to_string())
