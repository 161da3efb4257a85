"""Hospital records: split one wide sheet into seven typed tables, validate them, accept or
reject new bookings, show doctors their patients, and report monthly revenue.

All jobs take DataFrames and return DataFrames; nothing is updated in place.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.joins import small_side
from quarry.operators.quality import violation_rows
from quarry.operators.relational import extract_entity, in_month

# Target tables: (sheet prefix, presence column, {sheet column: (table column, type)}).
ENTITIES: dict[str, tuple[str, str, dict[str, tuple[str, str]]]] = {
    "departments": ("Departments", "DepartmentID", {
        "DepartmentID": ("department_id", "bigint"), "Name": ("name", "string")}),
    "doctors": ("Doctors", "DepartmentID", {
        "DoctorID": ("doctor_id", "bigint"), "Name": ("name", "string"), "Specialization": ("specialization", "string"),
        "Role": ("role", "string"), "DepartmentID": ("department_id", "bigint")}),
    "patients": ("Patients", "PatientID", {
        "PatientID": ("patient_id", "bigint"), "Name": ("name", "string"), "DateOfBirth": ("date_of_birth", "day_first_date"),
        "Gender": ("gender", "string"), "Phone": ("phone", "string")}),
    "appointments": ("Appointments", None, {
        "AppointmentID": ("appointment_id", "bigint"), "PatientID": ("patient_id", "bigint"),
        "DoctorID": ("doctor_id", "bigint"), "AppointmentTime": ("appointment_time", "day_first_timestamp"),
        "Status": ("status", "string")}),
    "prescriptions": ("Prescriptions", "PrescriptionID", {
        "PrescriptionID": ("prescription_id", "bigint"), "AppointmentID": ("appointment_id", "bigint"),
        "Medication": ("medication", "string"), "Dosage": ("dosage", "string")}),
    "bills": ("Bills", "BillID", {
        "BillID": ("bill_id", "bigint"), "AppointmentID": ("appointment_id", "bigint"), "Amount": ("amount", "decimal(10,2)"),
        "Paid": ("paid", "tinyint"), "BillDate": ("bill_date", "timestamp_ntz")}),
    "lab_reports": ("LabReports", "ReportID", {
        "ReportID": ("report_id", "bigint"), "AppointmentID": ("appointment_id", "bigint"),
        "ReportData": ("report_data", "string"), "CreatedAt": ("created_at", "timestamp_ntz")}),
}

# Declared constraints: NOT NULL columns, maximum lengths, allowed codes, and references.
REQUIRED = {"departments": ["name"]}
MAX_LENGTH = {
    "departments": {"name": 50},
    "doctors": {"name": 50, "specialization": 100, "role": 50},
    "patients": {"name": 50, "gender": 1, "phone": 15},
    "appointments": {"status": 50},
    "prescriptions": {"medication": 100, "dosage": 100},
}
ALLOWED = {"patients": ("gender", ["m", "f", "o"]), "appointments": ("status", ["Scheduled", "Completed", "Cancelled"])}
REFERENCES = [
    ("doctors", "department_id", "departments", "department_id"),
    ("appointments", "patient_id", "patients", "patient_id"),
    ("appointments", "doctor_id", "doctors", "doctor_id"),
    ("prescriptions", "appointment_id", "appointments", "appointment_id"),
    ("bills", "appointment_id", "appointments", "appointment_id"),
    ("lab_reports", "appointment_id", "appointments", "appointment_id"),
]


def _typed(c: Column, kind: str) -> Column:
    text = F.nullif(F.trim(c), F.lit(""))
    if kind == "day_first_date":
        return F.try_to_date(text, "d-M-yyyy")
    if kind == "day_first_timestamp":
        return F.try_to_timestamp(text, F.lit("d-M-yyyy H:m")).cast("timestamp_ntz")
    if kind == "string":
        return F.nullif(c, F.lit(""))
    return text.try_cast(kind)


def _distinct_rows(part: DataFrame, whole: list[str]) -> DataFrame:
    """``part.distinct()``, with the text of ``whole`` columns shuffled as numbers wherever that loses nothing."""
    number = {c: F.col(c).try_cast("bigint") for c in whole}
    plain = {c: F.coalesce(n.cast("string") == F.col(c), F.lit(False)) for c, n in number.items()}
    packed = part.select(
        *[c for c in part.columns if c not in whole],
        *[F.when(plain[c], number[c]).alias(f"_n_{c}") for c in whole],
        *[F.when(~plain[c], F.col(c)).alias(f"_t_{c}") for c in whole])
    return packed.distinct().select(
        *[F.coalesce(F.col(f"_n_{c}").cast("string"), F.col(f"_t_{c}")).alias(c) if c in whole else F.col(c) for c in part.columns])


def split_sheet(wide: DataFrame) -> dict[str, DataFrame]:
    """The seven entity tables of the wide sheet, typed, one row per distinct entity row.

    A row of the sheet carries an entity only when its presence column is non-empty; the same
    entity repeated on many sheet rows collapses to one row (a distinct per entity).
    """
    out = {}
    for table, (prefix, present, columns) in ENTITIES.items():
        if present:
            part = extract_entity(wide, prefix, present)
        else:
            part = wide.select(*[F.col(f"`{prefix}.{c}`").alias(c) for c in columns])
        rows = _distinct_rows(part, [c for c, (_, kind) in columns.items() if kind == "bigint"])
        out[table] = rows.select(*[_typed(F.col(src), kind).alias(dst) for src, (dst, kind) in columns.items()])
    return out


def table_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every key, reference, required-value, allowed-code and length violation as
    (table_name, row_id, rule, column_name). NULL passes the reference and code rules."""
    parts = []
    for name, df in tables.items():
        key = df.columns[0]
        rules = [("not_null", key, F.col(key).isNull())]
        rules += [("not_null", c, F.col(c).isNull()) for c in REQUIRED.get(name, [])]
        rules += [("max_length", c, F.length(c) > n) for c, n in MAX_LENGTH.get(name, {}).items()]
        if name in ALLOWED:
            col, values = ALLOWED[name]
            rules.append(("allowed", col, ~F.lower(col).isin([v.lower() for v in values])))
        parts.append(violation_rows(df, F.col(key), name, rules))
        # Every row of a repeated key is reported; the rows themselves need not be shuffled for it.
        repeated = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
        parts.append(repeated.select(
            F.lit(name).alias("table_name"), F.col(key).cast("bigint").alias("row_id"),
            F.lit("primary_key").alias("rule"), F.lit(key).alias("column_name"), F.explode(F.sequence(F.lit(1), "_n"))).drop("col"))
    for child, col, parent, pcol in REFERENCES:
        df = tables[child]
        keys = tables[parent].select(F.col(pcol).alias("_ref")).where(F.col("_ref").isNotNull()).distinct()
        # Only the references are shuffled to find the unknown ones; their rows are looked up afterwards.
        unknown = df.select(F.col(col).alias("_key")).where("_key IS NOT NULL").distinct().join(keys, F.col("_key") == F.col("_ref"), "left_anti")
        orphans = df.join(small_side(unknown), F.col(col) == F.col("_key"))
        parts.append(orphans.select(
            F.lit(child).alias("table_name"), F.col(df.columns[0]).cast("bigint").alias("row_id"),
            F.lit("foreign_key").alias("rule"), F.lit(col).alias("column_name")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine(tables: Mapping[str, DataFrame], violations: DataFrame) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Split each table into rows without violations and quarantined rows.

    Rows are matched to violations by key; a NULL key is itself a violation.
    """
    clean, held = {}, {}
    for name, df in tables.items():
        key = df.columns[0]
        bad = violations.where((F.col("table_name") == name) & F.col("row_id").isNotNull()).select(
            F.col("row_id").alias(key)).distinct()
        bad = small_side(bad)
        clean[name] = df.where(F.col(key).isNotNull()).join(bad, key, "left_anti")
        held[name] = df.join(bad, key, "left_semi").unionByName(df.where(F.col(key).isNull()))
    return clean, held


def normalize_summary(tables: Mapping[str, DataFrame], clean: Mapping[str, DataFrame], violations: DataFrame) -> DataFrame:
    """One row per table: rows, rows kept, rows quarantined, violations found."""
    spark = violations.sparkSession
    counts = {r["table_name"]: r["n"] for r in violations.groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = []
    for name, df in tables.items():
        total, kept = df.count(), clean[name].count()
        rows.append((name, total, kept, total - kept, counts.get(name, 0)))
    return spark.createDataFrame(rows, "table_name string, rows bigint, rows_kept bigint, rows_quarantined bigint, "
                                       "violations bigint")


def validate_bookings(existing: DataFrame, batch: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Accept or reject requested appointments in submission order.

    ``batch``: request_seq, appointment_id, patient_id, doctor_id, appointment_time, status.
    A time before ``as_of`` is rejected first. Then a slot (doctor, time) is taken by an existing
    Scheduled appointment, or by the first accepted Scheduled request in the batch: every later
    request for that slot is rejected whatever its own status. NULL doctor or time never clashes.
    Expressed as per-slot aggregates and joins, so no slot's requests are replayed one by one.
    """
    slot = ["doctor_id", "appointment_time"]
    taken = existing.where(F.lower(F.trim("status")) == "scheduled").where(
        F.col("doctor_id").isNotNull() & F.col("appointment_time").isNotNull()
    ).select(*slot).distinct().withColumn("_taken", F.lit(True))
    past = F.col("appointment_time") < F.lit(as_of)
    judged = batch.withColumn("_past", F.coalesce(past, F.lit(False)))
    first_sched = judged.where(~F.col("_past") & (F.lower(F.trim("status")) == "scheduled")).where(
        F.col("doctor_id").isNotNull() & F.col("appointment_time").isNotNull()
    ).groupBy(*slot).agg(F.min("request_seq").alias("_first"))
    with_slots = judged.join(taken, slot, "left").join(first_sched, slot, "left")
    outcome = (
        F.when(F.col("_past"), F.lit("rejected: time in the past"))
        .when(F.coalesce(F.col("_taken"), F.lit(False)), F.lit("rejected: slot already scheduled"))
        .when(F.col("_first").isNotNull() & (F.col("request_seq") > F.col("_first")), F.lit("rejected: slot already scheduled"))
        .otherwise(F.lit("accepted"))
    )
    return with_slots.select(*batch.columns, outcome.alias("outcome")).orderBy("request_seq")


def doctor_patient_view(tables: Mapping[str, DataFrame], viewers: DataFrame) -> DataFrame:
    """Visits each viewing doctor may see, with medications and lab reports.

    A senior doctor (role compared ignoring case) sees every appointment of a doctor in the same
    department; anyone else sees appointments they hold. Both are equi-joins; a visit with several
    prescriptions and reports yields their combinations, and a visit with none one row of NULLs.
    """
    doctors, appts = tables["doctors"], tables["appointments"]
    v = viewers.select("viewer_id").distinct().join(
        doctors.select(F.col("doctor_id").alias("viewer_id"), F.col("role").alias("_role"),
                       F.col("department_id").alias("_dept")), "viewer_id", "inner")
    senior = F.lower(F.trim("_role")) == "senior"
    dept_doctors = doctors.select(F.col("doctor_id").alias("_doc"), F.col("department_id").alias("_dept"))
    by_dept = v.where(senior).join(dept_doctors, "_dept").select("viewer_id", F.col("_doc").alias("doctor_id"))
    own = v.where(~senior | F.col("_role").isNull()).select("viewer_id", F.col("viewer_id").alias("doctor_id"))
    visible = by_dept.unionByName(own).join(appts, "doctor_id", "inner")
    patients = tables["patients"].select("patient_id", "name", "gender")
    meds = tables["prescriptions"].select("appointment_id", "medication")
    reports = tables["lab_reports"].select("appointment_id", "report_data")
    return (
        visible.join(patients, "patient_id", "inner")
        .join(meds, "appointment_id", "left")
        .join(reports, "appointment_id", "left")
        .select("viewer_id", "doctor_id", "patient_id", "name", "gender", "appointment_time", "medication", "report_data")
    )


def monthly_revenue(tables: Mapping[str, DataFrame], year: int, month: int, literal_join: bool = False) -> DataFrame:
    """Billed amount per department name for one calendar month, paid or not.

    Bills reach a department through the appointment's doctor. ``literal_join`` reproduces the
    original report, which matched department ids against doctor ids.
    """
    bills = in_month(tables["bills"], "bill_date", year, month)
    appts = tables["appointments"].select("appointment_id", "doctor_id")
    doctors = tables["doctors"].select("doctor_id", "department_id")
    depts = tables["departments"].select(F.col("department_id").alias("_dept_id"), F.col("name").alias("department"))
    joined = bills.join(appts, "appointment_id").join(doctors, "doctor_id")
    key = F.col("doctor_id") if literal_join else F.col("department_id")
    return joined.join(depts, key == F.col("_dept_id")).groupBy("department").agg(
        F.sum("amount").alias("total_revenue")
    )
