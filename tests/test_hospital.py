"""Hospital jobs on small hand-built records (names and values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quarry.plans.hospital import records as H

APPT = "appointment_id bigint, patient_id bigint, doctor_id bigint, appointment_time timestamp_ntz, status string"


def test_booking_rules_follow_submission_order(spark):
    slot = dt.datetime(2030, 1, 1, 9, 0)
    existing = spark.createDataFrame([(1, 1, 7, dt.datetime(2030, 1, 2, 9, 0), "Scheduled"),
                                      (2, 1, 7, dt.datetime(2030, 1, 3, 9, 0), "Cancelled")], APPT)
    batch = spark.createDataFrame(
        [(1, 10, 1, 5, slot, "Cancelled"), (2, 11, 1, 5, slot, "Scheduled"), (3, 12, 1, 5, slot, "Completed"),
         (4, 13, 1, 7, dt.datetime(2030, 1, 2, 9, 0), "Completed"), (5, 14, 1, 7, dt.datetime(2030, 1, 3, 9, 0), "Scheduled"),
         (6, 15, 1, 5, dt.datetime(2020, 1, 1, 9, 0), "Scheduled"), (7, 16, 1, None, slot, "Scheduled")],
        "request_seq bigint, " + APPT)
    got = {r["request_seq"]: r["outcome"] for r in H.validate_bookings(existing, batch, dt.datetime(2026, 1, 1)).collect()}
    assert got == {1: "accepted", 2: "accepted", 3: "rejected: slot already scheduled",
                   4: "rejected: slot already scheduled", 5: "accepted", 6: "rejected: time in the past", 7: "accepted"}


def _tables(spark):
    return {
        "departments": spark.createDataFrame([(1, "Cardiology"), (2, "Oncology")], "department_id bigint, name string"),
        "doctors": spark.createDataFrame([(1, "Dr A", "x", "senior", 2), (2, "Dr B", "x", "Junior", 2), (3, "Dr C", "x", "Junior", 1)],
                                         "doctor_id bigint, name string, specialization string, role string, department_id bigint"),
        "patients": spark.createDataFrame([(1, "P1", dt.date(1980, 1, 1), "f", "1"), (2, "P2", dt.date(1990, 1, 1), "m", "2")],
                                          "patient_id bigint, name string, date_of_birth date, gender string, phone string"),
        "appointments": spark.createDataFrame([(10, 1, 2, dt.datetime(2024, 5, 1, 9, 0), "Completed"),
                                               (11, 2, 3, dt.datetime(2024, 5, 2, 9, 0), "Completed")], APPT),
        "prescriptions": spark.createDataFrame([(100, 10, "m1", "d"), (101, 10, "m2", "d")],
                                               "prescription_id bigint, appointment_id bigint, medication string, dosage string"),
        "lab_reports": spark.createDataFrame([(200, 10, "r1", dt.datetime(2024, 5, 1)), (201, 10, "r2", dt.datetime(2024, 5, 1))],
                                             "report_id bigint, appointment_id bigint, report_data string, created_at timestamp_ntz"),
        "bills": spark.createDataFrame([(300, 10, "120.50", 1, dt.datetime(2024, 5, 3)), (301, 11, "80.00", 0, dt.datetime(2024, 6, 1))],
                                       "bill_id bigint, appointment_id bigint, amount string, paid tinyint, bill_date timestamp_ntz")
        .withColumn("amount", F.col("amount").cast("decimal(10,2)")),
    }


def test_senior_sees_department_others_their_own(spark):
    tables = _tables(spark)
    viewers = spark.createDataFrame([(1,), (2,), (3,), (99,)], "viewer_id bigint")
    rows = H.doctor_patient_view(tables, viewers).collect()
    by_viewer = {}
    for r in rows:
        by_viewer.setdefault(r["viewer_id"], []).append(r)
    assert len(by_viewer[1]) == 4 and len(by_viewer[2]) == 4
    assert len(by_viewer[3]) == 1 and by_viewer[3][0]["medication"] is None
    assert 99 not in by_viewer


def test_revenue_goes_to_the_doctors_department(spark):
    tables = _tables(spark)
    # Doctor 1 works in department 2; the literal join would credit department 1.
    tables["appointments"] = tables["appointments"].withColumn(
        "doctor_id", F.when(F.col("appointment_id") == 10, F.lit(1)).otherwise(F.col("doctor_id")).cast("bigint"))
    got = {r["department"]: float(r["total_revenue"]) for r in H.monthly_revenue(tables, 2024, 5).collect()}
    assert got == {"Oncology": 120.5}
    literal = {r["department"]: float(r["total_revenue"]) for r in H.monthly_revenue(tables, 2024, 5, literal_join=True).collect()}
    assert literal == {"Cardiology": 120.5}


def test_sheet_split_types_and_flags_defects(spark):
    cols = [f"{e}.{c}" for e, (_, _, m) in [(v[0], v) for v in H.ENTITIES.values()] for c in m]
    base = {c: "" for c in cols}
    row1 = dict(base, **{"Departments.DepartmentID": "1", "Departments.Name": "Cardiology",
                         "Patients.PatientID": "5", "Patients.Name": "P", "Patients.DateOfBirth": "3-7-1980",
                         "Patients.Gender": "x", "Patients.Phone": "1",
                         "Appointments.AppointmentID": "9", "Appointments.PatientID": "5",
                         "Appointments.AppointmentTime": "1-2-2024 9:5", "Appointments.Status": "Scheduled"})
    row2 = dict(base, **{"Appointments.AppointmentID": "9", "Appointments.PatientID": "5",
                         "Appointments.AppointmentTime": "1-2-2024 9:5", "Appointments.Status": "Scheduled"})
    wide = spark.createDataFrame([tuple(r[c] for c in cols) for c in [None] for r in (row1, row2)],
                                 ", ".join(f"`{c}` string" for c in cols))
    tables = H.split_sheet(wide)
    p = tables["patients"].first()
    assert p["date_of_birth"] == dt.date(1980, 7, 3)
    a = tables["appointments"].first()
    assert a["appointment_time"] == dt.datetime(2024, 2, 1, 9, 5) and tables["appointments"].count() == 1
    rules = {(r["table_name"], r["rule"], r["column_name"]) for r in H.table_violations(tables).collect()}
    assert ("patients", "allowed", "gender") in rules


def test_every_row_of_a_repeated_key_is_reported_without_shuffling_the_rows(spark):
    tables = {name: spark.createDataFrame([], ", ".join(f"{c} {'string' if k in ('string', 'day_first_date') else 'timestamp_ntz' if k == 'day_first_timestamp' else k}"
                                                        for c, k in columns.values())) for name, (_, _, columns) in H.ENTITIES.items()}
    tables["departments"] = spark.createDataFrame([(1, "a"), (1, "b"), (1, "c"), (2, "d"), (None, "e"), (None, "f")], "department_id bigint, name string")
    found = H.table_violations(tables)
    assert sorted(r["row_id"] for r in found.where("rule = 'primary_key'").collect()) == [1, 1, 1]
    assert "LeftSemi" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_violations_are_matched_without_shuffling_the_tables(spark):
    tables = _tables(spark)
    unknown = spark.createDataFrame([(102, 99, "m3", "d"), (103, None, "m4", "d")], tables["prescriptions"].schema)
    tables["prescriptions"] = tables["prescriptions"].unionByName(unknown)
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As with tables so large that Spark does not expect few violations.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        violations = H.table_violations(tables)
        assert [tuple(r) for r in violations.where("rule = 'foreign_key'").collect()] == [("prescriptions", 102, "foreign_key", "appointment_id")]
        clean, held = H.quarantine(tables, violations)
        assert sorted(r[0] for r in clean["prescriptions"].collect()) == [100, 101, 103]
        assert [r[0] for r in held["prescriptions"].collect()] == [102]
        assert "SortMergeJoin" not in clean["prescriptions"]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)


def test_numbers_written_differently_stay_separate_rows(spark):
    ids = ["7", "7", "07", " 7", "x", "", None, None]
    got = H._distinct_rows(spark.createDataFrame([(i, "a") for i in ids], "id string, name string"), ["id"])
    assert sorted((r["id"] for r in got.collect()), key=str) == sorted(set(ids), key=str)
