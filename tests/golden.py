"""A hand-checkable data set: twelve reports, fifteen vaccine rows and thirteen symptom rows.

All of it is made up for the tests. Each report exercises one rule: repeated rows fan out,
a missing or zero age, band edges, another vaccine type under the pfizer prefix, a report
naming two manufacturers, ids missing from one table.
"""

import os

from cohortlens.sources.schemas import REPORTS_SCHEMA, SYMPTOMS_SCHEMA, VACCINES_SCHEMA

REPORTS = [  # VAERS_ID, CAGE_YR, DIED, L_THREAT, RECOVD
    (1, "30.0", None, "Y", "Y"), (2, "70.0", "Y", "Y", "N"), (3, "14.5", None, "Y", "Y"),
    (4, None, "Y", None, None), (5, "0.0", None, None, None), (6, "65.0", "Y", "Y", "Y"),
    (7, "15.0", None, None, "U"), (8, "24.0", "Y", None, None), (9, "25.0", "Y", None, None),
    (10, "64.0", None, None, None), (11, "1.0", None, None, None), (13, "25.0", None, None, None),
]
VACCINES = [  # VAERS_ID, VAX_TYPE, VAX_MANU
    (1, "COVID19", "MODERNA"), (2, "COVID19", "MODERNA"), (2, "COVID19", "MODERNA"),
    (3, "COVID19", "PFIZER\\BIONTECH"), (4, "COVID19", "PFIZER\\BIONTECH"),
    (5, "COVID19", "MODERNA"), (6, "PNC13", "PFIZER\\OTHER"), (7, "COVID19", "JANSSEN"),
    (8, "COVID19", "JANSSEN"), (8, "COVID19", "PFIZER\\BIONTECH"), (9, "COVID19", "MODERNA"),
    (10, "COVID19", "UNKNOWN"), (11, "COVID19", "MODERNA"), (12, "COVID19", "JANSSEN"),
    (13, "COVID19", "JANSSEN"),
]
SYMPTOMS = [  # VAERS_ID, SYMPTOM1..5
    (1, "Chills", "Headache", None, None, None),
    (2, "Chills", "Dyspnoea", "Fatigue", "Headache", "Nausea"),
    (2, "Pyrexia", None, None, None, None),
    (3, "Headache", "Product administered to patient of inappropriate age", None, None, None),
    (4, "Fatigue", None, None, None, None), (5, "Pyrexia", None, None, None, None),
    (6, "Rash", None, None, None, None), (7, "No adverse event", None, None, None, None),
    (8, "Headache", "Pyrexia", None, None, None), (10, "Chills", None, None, None, None),
    (11, "Ménière", None, None, None, None), (12, "Rash", None, None, None, None),
    (13, "No adverse event", None, None, None, None),
]


def _padded(schema, rows, given):
    names = schema.fieldNames()
    out = []
    for r in rows:
        values = dict(zip(given, r))
        out.append(tuple(values.get(n) for n in names))
    return out


def write_golden(spark, folder: str) -> str:
    """Write the three tables as Parquet under ``folder`` with their full schemas."""
    os.makedirs(folder, exist_ok=True)
    tables = {
        "case_reports": (REPORTS_SCHEMA, REPORTS, ["VAERS_ID", "CAGE_YR", "DIED", "L_THREAT", "RECOVD"]),
        "case_vaccines": (VACCINES_SCHEMA, VACCINES, ["VAERS_ID", "VAX_TYPE", "VAX_MANU"]),
        "case_symptoms": (SYMPTOMS_SCHEMA, SYMPTOMS,
                          ["VAERS_ID", "SYMPTOM1", "SYMPTOM2", "SYMPTOM3", "SYMPTOM4", "SYMPTOM5"]),
    }
    for name, (schema, rows, given) in tables.items():
        spark.createDataFrame(_padded(schema, rows, given), schema).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
