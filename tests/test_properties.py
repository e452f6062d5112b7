"""Properties checked on generated inputs: substring pairs, distances, latest versions."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from climastay.functions.geo import great_circle_m

# Made-up names over a small alphabet with an accent, so containment happens often.
names = st.lists(st.text(alphabet="abVé́- ", min_size=1, max_size=6), min_size=1, max_size=8, unique=True)
SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


coords = st.tuples(st.floats(-90, 90), st.floats(-180, 180))


@SLOW
@given(points=st.lists(st.tuples(coords, coords), min_size=1, max_size=20))
def test_distance_is_symmetric_bounded_and_zero_on_itself(spark, points):
    rows = [(a[0], a[1], b[0], b[1]) for a, b in points]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    out = df.select(
        great_circle_m("a", "b", "c", "d").alias("ab"), great_circle_m("c", "d", "a", "b").alias("ba"),
        great_circle_m("a", "b", "a", "b").alias("aa"),
    ).collect()
    half_circumference = 3.14159266 * 6356752.0
    for r in out:
        assert abs(r["ab"] - r["ba"]) <= 1e-6 * max(1.0, r["ab"])
        assert 0.0 <= r["ab"] <= half_circumference
        assert r["aa"] == 0.0


versions = st.lists(
    st.tuples(st.sampled_from(["S1", "S2"]), st.integers(0, 3), st.one_of(st.none(), st.integers(0, 5)),
              st.sampled_from(["x", "y"])),
    min_size=1, max_size=25,
)
