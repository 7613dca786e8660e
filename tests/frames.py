"""Comparison helpers: two result tables are equal as multisets of rows,
doubles compared after rounding."""

import pandas as pd


def _canon(df: pd.DataFrame, cols) -> pd.DataFrame:
    df = df[cols].copy()
    for c in cols:
        s = df[c]
        if str(s.dtype).startswith("datetime64") and getattr(s.dt, "tz", None) is not None:
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        kind = s.dtype.kind
        if kind in "iuf":
            s = (s.astype(float).round(9) + 0.0).map(lambda v: "nan" if v != v else repr(v))
        elif kind == "M":
            clean = s.dropna()
            midnight = (clean == clean.dt.normalize()).all()
            s = s.dt.strftime("%Y-%m-%d" if midnight else "%Y-%m-%d %H:%M:%S.%f").fillna("None")
        else:
            s = s.map(lambda v: "None" if v is None or (isinstance(v, float) and v != v) else str(v))
        df[c] = s
    return df.sort_values(list(cols)).reset_index(drop=True)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame):
    cols = list(actual.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    a, b = _canon(actual, cols), _canon(expected, cols)
    assert len(a) == len(b), (len(a), len(b))
    diff = (a.values != b.values).any(axis=1)
    assert not diff.any(), pd.concat([a[diff].head(3), b[diff].head(3)])
