"""Properties checked on generated inputs: the distributed operators equal plain-Python models."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.operators.joins import not_in_join
from quarry.operators.ranking import average_rank, number_rows, rank_table
from quarry.plans.hospital.records import validate_bookings

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
small_ints = st.lists(st.one_of(st.none(), st.integers(-5, 5)), max_size=25)


@SETTINGS
@given(values=st.lists(st.integers(0, 6), min_size=1, max_size=60), parts=st.integers(1, 7))
def test_number_rows_equals_sorted_positions(spark, values, parts):
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v bigint, i bigint").repartition(parts)
    got = sorted((r["v"], r["i"], r["n"]) for r in number_rows(df, [F.col("v"), F.col("i")], "n").collect())
    expected = [(v, i, n + 1) for n, (v, i) in enumerate(sorted((v, i) for i, v in enumerate(values)))]
    assert got == expected


@SETTINGS
@given(left=small_ints, right=small_ints)
def test_not_in_matches_sql_semantics(spark, left, right):
    l_df = spark.createDataFrame([(v,) for v in left], "k bigint")
    r_df = spark.createDataFrame([(v,) for v in right], "k bigint")
    got = sorted((r[0] for r in not_in_join(l_df, r_df, "k", "k").collect()), key=lambda x: (x is None, x))
    if not right:
        expected = left
    elif any(v is None for v in right):
        expected = []
    else:
        expected = [v for v in left if v is not None and v not in right]
    assert got == sorted(expected, key=lambda x: (x is None, x))


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.integers(0, 8)), min_size=1, max_size=50))
def test_average_ranks_match_pandas(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    ranks = rank_table(df, "v", buckets=4)
    got = {r["v"]: r["rank"] for r in ranks.select("v", average_rank(ranks).alias("rank")).collect()}
    s = pd.Series([v for v in values if v is not None], dtype="float64")
    expected = dict(zip(s, s.rank(method="average")))
    assert got == {int(k): v for k, v in expected.items()}


@SETTINGS
@given(requests=st.lists(st.tuples(st.integers(0, 2), st.integers(0, 3), st.sampled_from(["Scheduled", "Cancelled", "Completed"])),
                         max_size=20),
       existing=st.lists(st.tuples(st.integers(0, 2), st.integers(0, 3)), max_size=4))
def test_booking_rules_equal_row_at_a_time_model(spark, requests, existing):
    base = dt.datetime(2030, 1, 1)
    as_of = base + dt.timedelta(hours=1)
    slot_time = {h: base + dt.timedelta(hours=h) for h in range(4)}
    batch = spark.createDataFrame(
        [(i, i, 1, d, slot_time[h], s) for i, (d, h, s) in enumerate(requests)],
        "request_seq bigint, appointment_id bigint, patient_id bigint, doctor_id bigint, appointment_time timestamp_ntz, "
        "status string")
    booked = spark.createDataFrame(
        [(100 + i, 1, d, slot_time[h], "Scheduled") for i, (d, h) in enumerate(existing)],
        "appointment_id bigint, patient_id bigint, doctor_id bigint, appointment_time timestamp_ntz, status string")
    got = [r["outcome"] for r in validate_bookings(booked, batch, as_of).collect()]
    taken = {(d, slot_time[h]) for d, h in existing}
    expected = []
    for d, h, s in requests:
        t = slot_time[h]
        if t < as_of:
            expected.append("rejected: time in the past")
        elif (d, t) in taken:
            expected.append("rejected: slot already scheduled")
        else:
            expected.append("accepted")
            if s == "Scheduled":
                taken.add((d, t))
    assert got == expected
