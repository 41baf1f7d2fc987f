"""The column parsers agree with plain-Python statements of the same rules on generated text."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from wattsight.functions.text import bandwidth_mbps, format_time_of_day, lenient_number
from wattsight.sources.tables import read_qos_csv

DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def py_number(s):
    if s is None:
        return None
    t = s.strip()
    return float(t) if DECIMAL.match(t) else None


def py_mbps(s):
    if s is None:
        return None
    t = s.strip()
    for unit, factor in (("Kbps", 1000.0), ("Mbps", 1.0)):
        if unit in t:
            rest = t.replace(" " + unit, "")
            return float(rest) / factor if DECIMAL.match(rest) else None
    return None


def py_time(s):
    if s is None:
        return None
    m = re.match(r"^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$", s)
    if not m:
        return None
    h, mi, se = (int(g) for g in m.groups())
    return f"{h:02d}:{mi:02d}:{se:02d}" if h < 24 and mi < 60 and se < 60 else None


numbers = st.one_of(
    st.integers(-1000, 100000).map(str),
    st.floats(0, 1e4, allow_nan=False).map(lambda f: f"{f:.3f}"),
    st.sampled_from(["1e3", ".5", "5.", "-0.5", "1d", "NaN", "", "1,000", "inf"]),
)
spaces = st.sampled_from(["", " ", "  ", "\t"])
units = st.sampled_from([" Kbps", " Mbps", "Kbps", " mbps", " Gbps", "", " Kbps Kbps"])
bandwidths = st.builds(lambda a, n, u, b: a + n + u + b, spaces, numbers, units, spaces)
times = st.one_of(
    st.builds(lambda h, m, s: f"{h}:{m}:{s}", st.integers(0, 30), st.integers(0, 70), st.integers(0, 70)),
    st.sampled_from(["07:15", "noon", "7.15.00", "", "1:2:3:4", "001:02:03"]),
)


@settings(max_examples=1, deadline=None)
@given(st.lists(bandwidths, min_size=200, max_size=200), st.lists(times, min_size=200, max_size=200))
def test_parsers_match_python(spark, bws, tms):
    df = spark.createDataFrame(list(zip(bws, tms)), "b string, t string")
    rows = df.select(bandwidth_mbps("b"), lenient_number("b"), format_time_of_day("t")).collect()
    for (b, t), r in zip(zip(bws, tms), rows):
        want_bw = py_mbps(b)
        assert (r[0] is None) == (want_bw is None), b
        if want_bw is not None:
            assert abs(r[0] - want_bw) <= 1e-9 * max(1.0, abs(want_bw)), b
        want_n = py_number(b)
        assert (r[1] is None) == (want_n is None), b
        assert r[2] == py_time(t), t


def test_csv_reader_types_text_columns(spark, scratch):
    # Made-up log lines for the test.
    path = f"{scratch}/qos.csv"
    with open(path, "w") as f:
        f.write("row_id,Timestamp,User_ID,Application_Type,Signal_Strength,Latency,Required_Bandwidth,Allocated_Bandwidth\n")
        f.write("1,10:00:00,u1,video_stream,-80,20.5,500 Kbps,0.4\n")
        f.write("2,9:5:3,u2,,NA,x,2 Mbps,\n")
    rows = read_qos_csv(spark, path).orderBy("row_id").collect()
    assert rows[0]["Signal_Strength"] == -80.0 and rows[0]["Timestamp"] == "10:00:00"
    assert rows[1]["Signal_Strength"] is None and rows[1]["Latency"] is None and rows[1]["Allocated_Bandwidth"] is None


@settings(max_examples=5, deadline=None)
@given(st.integers(1, 400), st.integers(0, 10**9))
def test_split_flags_agree_with_split_ranks(spark, n, offset):
    from pyspark.sql import functions as F

    from wattsight.operators.splits import split_segments, test_flags, train_test_split

    df = spark.range(n).select((F.col("id") * 7 + F.lit(offset)).alias("row_id"))
    ranked, sizes = train_test_split(df)
    flagged, sizes2 = test_flags(df.repartition(3))
    assert sizes == sizes2 and sizes.n_test == -(-n // 5)
    assert sorted(ranked.select("row_id", "is_test").collect()) == sorted(flagged.select("row_id", "is_test").collect())
    cut = sizes.n_test + (sizes.n_train * 4) // 5
    segs = {r["row_id"]: r["segment"] for r in split_segments(df, [sizes.n_test, cut]).collect()}
    for r in ranked.select("row_id", "split_rank").collect():
        want = int(r["split_rank"] >= sizes.n_test) + int(r["split_rank"] >= cut)
        assert segs[r["row_id"]] == want
