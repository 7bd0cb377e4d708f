import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plancast.functions import series_region, view_zoom, zoom_step

WHITE = " \t\n\x0b\x0c\r"


def decoded_in_python(key: str) -> str:
    text = key.strip(WHITE)
    if text.startswith('"'):
        try:
            value = json.loads(text)
        except ValueError:
            return key
        if isinstance(value, str):
            return value
    return key


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(max_size=12), min_size=1, max_size=25))
def test_series_key_decoding_matches_python_json(spark, names):
    keys = []
    for n in names:
        keys += [json.dumps(n), json.dumps(n, ensure_ascii=False), " " + json.dumps(n) + "\t", n]
    df = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "i int, series string")
    got = {r.i: r.region for r in df.select("i", series_region("series").alias("region")).collect()}
    assert [got[i] for i in range(len(keys))] == [decoded_in_python(k) for k in keys]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.floats(min_value=0.0, max_value=400.0, allow_nan=False), min_size=1, max_size=30))
def test_zoom_matches_python(spark, spans):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(spans)], "i int, span double")
    rows = df.select("i", view_zoom("span").alias("z"), zoom_step(view_zoom("span")).alias("m")).collect()
    for r in rows:
        span = spans[r.i]
        want = 21 if span < 360 / 2**20 else min(21, max(1, math.floor(math.log2(360 / span))))
        assert r.z == want
        assert r.m == (want - 1 if want > 5 else want)
