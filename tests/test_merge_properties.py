"""Type 1 merge against a plain Python model on random small inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.operators.merge import scd1_merge

T0 = dt.datetime(2025, 1, 1)
T1 = dt.datetime(2025, 6, 1)
SCHEMA = "k string, a string, b string, create_dt timestamp_ntz, update_dt timestamp_ntz"
SRC_SCHEMA = SCHEMA + ", staged boolean"

keys = st.sampled_from(["k1", "k2", "k3", "k4", "k5"])
values = st.sampled_from([None, "x", "y", "x "])


def model(target, source):
    tgt = {r[0]: r for r in target}
    out = {}
    for k, a, b, c, u, staged in source:
        if k in tgt:
            t = tgt[k]
            if staged and (a, b) != (t[1], t[2]):
                out[k] = (k, a, b, t[3], u)
            else:
                out[k] = t
        elif staged:
            out[k] = (k, a, b, c, u)
    return sorted(out.values(), key=str)


@settings(max_examples=15, deadline=None)
@given(target=st.dictionaries(keys, st.tuples(values, values), max_size=5),
       source=st.dictionaries(keys, st.tuples(values, values, st.booleans()), max_size=5))
def test_merge_matches_model(spark, target, source):
    t_rows = [(k, a, b, T0, T0) for k, (a, b) in target.items()]
    s_rows = [(k, a, b, T1, T1, staged) for k, (a, b, staged) in source.items()]
    t = spark.createDataFrame(t_rows, SCHEMA)
    s = spark.createDataFrame(s_rows, SRC_SCHEMA)
    got = scd1_merge(t, s, "k", ["a", "b"], "staged").collect()
    assert sorted((tuple(r) for r in got), key=str) == model(t_rows, s_rows)
    # Merging the same source again changes nothing.
    again = scd1_merge(spark.createDataFrame(got, SCHEMA), s, "k", ["a", "b"], "staged").collect()
    assert sorted(again, key=str) == sorted(got, key=str)
