"""Cohort queries restated in plain SQL (DuckDB dialect), where SQL states the whole result."""

_NUMERIC = [
    "Age", "Year", "Genetic_Risk", "Air_Pollution", "Alcohol_Use", "Smoking", "Obesity_Level",
    "Treatment_Cost_USD", "Survival_Years", "Target_Severity_Score",
]
_CORRELATED = ["Age", "Genetic_Risk", "Air_Pollution", "Alcohol_Use", "Smoking", "Obesity_Level", "Survival_Years",
               "Target_Severity_Score"]

COHORT_DUPLICATES = """
SELECT count(*) AS total_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cohort_patients)) AS duplicate_rows
FROM cohort_patients
"""

COHORT_DESCRIBE = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
       CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50,
       quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM cohort_patients"""
    for c in _NUMERIC
)

CANCER_TYPE_COUNTS = """
SELECT Cancer_Type, count(*) AS patients,
       100.0 * count(*) / (SELECT count(*) FROM cohort_patients WHERE Cancer_Type IS NOT NULL) AS percent
FROM cohort_patients WHERE Cancer_Type IS NOT NULL GROUP BY 1
"""

EARLY_STAGE_RATE = """
SELECT Cancer_Type, count(Cancer_Stage) AS staged,
       count(*) FILTER (WHERE Cancer_Stage IN ('Stage 0', 'Stage I')) AS early,
       100.0 * count(*) FILTER (WHERE Cancer_Stage IN ('Stage 0', 'Stage I')) / nullif(count(Cancer_Stage), 0) AS early_pct
FROM cohort_patients WHERE Cancer_Type IS NOT NULL GROUP BY 1
"""

_AGE_BAND = """CASE WHEN Age > 0 AND Age <= 30 THEN '0-30' WHEN Age > 30 AND Age <= 45 THEN '31-45'
            WHEN Age > 45 AND Age <= 60 THEN '46-60' WHEN Age > 60 AND Age <= 75 THEN '61-75'
            WHEN Age > 75 AND Age <= 100 THEN '76+' END"""

COST_BURDEN = f"""
SELECT Country_Region, age_band, Gender, avg(Treatment_Cost_USD) AS mean_cost, count(*) AS patients
FROM (SELECT *, {_AGE_BAND} AS age_band FROM cohort_patients)
WHERE Country_Region IS NOT NULL AND age_band IS NOT NULL AND Gender IS NOT NULL
GROUP BY 1, 2, 3
"""

STAGE_OUTCOMES = """
SELECT Cancer_Stage, count(*) AS patients, avg(Treatment_Cost_USD) AS mean_cost, avg(Survival_Years) AS mean_survival
FROM cohort_patients WHERE Cancer_Stage IS NOT NULL GROUP BY 1
"""

COST_HISTOGRAM = """
WITH b AS (SELECT CASE WHEN min(Treatment_Cost_USD) = max(Treatment_Cost_USD) THEN min(Treatment_Cost_USD) - 0.5
                       ELSE min(Treatment_Cost_USD) END AS lo,
                  CASE WHEN min(Treatment_Cost_USD) = max(Treatment_Cost_USD) THEN max(Treatment_Cost_USD) + 0.5
                       ELSE max(Treatment_Cost_USD) END AS hi
           FROM cohort_patients),
w AS (SELECT lo, (hi - lo) / 30.0 AS width FROM b WHERE lo IS NOT NULL),
c AS (SELECT least(CAST(floor((Treatment_Cost_USD - lo) / width) AS INTEGER) + 1, 30) AS bin, count(*) AS n
      FROM cohort_patients, w WHERE Treatment_Cost_USD IS NOT NULL GROUP BY 1),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 31))
SELECT g.bin, lo + (g.bin - 1) * width AS lower, lo + g.bin * width AS upper, coalesce(c.n, 0) AS patients
FROM g CROSS JOIN w LEFT JOIN c ON c.bin = g.bin
"""

ENCODE_CATEGORIES = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, v AS value, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT {c} AS v FROM cohort_patients WHERE {c} IS NOT NULL)"""
    for c in ["Gender", "Country_Region", "Cancer_Type", "Cancer_Stage"]
)

COHORT_PEARSON_MATRIX = "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
       CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0
            THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS r FROM cohort_patients"""
    for a in _CORRELATED for b in _CORRELATED
)

SEVERITY_DENSITY = """
WITH s AS (SELECT count(Target_Severity_Score) AS n, stddev_samp(Target_Severity_Score) AS sd,
                  min(Target_Severity_Score) AS lo, max(Target_Severity_Score) AS hi FROM cohort_patients),
p AS (SELECT n, lo, (hi - lo) / 199.0 AS step, sd * pow(n, -0.2) AS h FROM s),
g AS (SELECT CAST(range AS INTEGER) AS i FROM range(1, 201))
SELECT g.i, p.lo + (g.i - 1) * p.step AS x,
       sum(exp(-pow(p.lo + (g.i - 1) * p.step - c.Target_Severity_Score, 2) / (2 * p.h * p.h)))
         / (p.n * p.h * sqrt(2 * pi())) AS density
FROM g CROSS JOIN p CROSS JOIN (SELECT Target_Severity_Score FROM cohort_patients WHERE Target_Severity_Score IS NOT NULL) c
GROUP BY g.i, p.lo, p.step, p.n, p.h
"""

SURVIVAL_CURVES = """
SELECT g.cancer_type, g.cancer_stage, g.years, count(*) AS at_risk, count(*) FILTER (WHERE p.Survival_Years = g.years) AS deaths,
       count(*) FILTER (WHERE p.Survival_Years > g.years) / any_value(g.patients) AS survival
FROM (SELECT DISTINCT Cancer_Type AS cancer_type, Cancer_Stage AS cancer_stage, Survival_Years AS years,
             count(*) OVER (PARTITION BY Cancer_Type, Cancer_Stage) AS patients
      FROM cohort_patients WHERE Survival_Years IS NOT NULL) g
JOIN cohort_patients p ON p.Cancer_Type = g.cancer_type AND p.Cancer_Stage = g.cancer_stage AND p.Survival_Years >= g.years
GROUP BY 1, 2, 3
"""
