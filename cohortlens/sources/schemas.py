"""Declared schemas of the three report files, in the published file layouts' column order."""

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)


def _schema(spec):
    return StructType([StructField(name, typ, True) for name, typ in spec])


_S = StringType()

REPORTS_SCHEMA = _schema([
    ("VAERS_ID", LongType()), ("RECVDATE", _S), ("STATE", _S), ("AGE_YRS", _S),
    ("CAGE_YR", _S), ("CAGE_MO", _S), ("SEX", _S), ("RPT_DATE", _S), ("DIED", _S),
    ("DATEDIED", _S), ("L_THREAT", _S), ("ER_VISIT", _S), ("HOSPITAL", _S), ("HOSPDAYS", _S),
    ("X_STAY", _S), ("DISABLE", _S), ("RECOVD", _S), ("VAX_DATE", _S), ("ONSET_DATE", _S),
    ("NUMDAYS", _S), ("LAB_DATA", _S), ("V_ADMINBY", _S), ("V_FUNDBY", _S), ("OTHER_MEDS", _S),
    ("CUR_ILL", _S), ("HISTORY", _S), ("PRIOR_VAX", _S), ("SPLTTYPE", _S),
    ("FORM_VERS", IntegerType()), ("TODAYS_DATE", _S), ("BIRTH_DEFECT", _S), ("OFC_VISIT", _S),
    ("ER_ED_VISIT", _S), ("ALLERGIES", _S),
])

VACCINES_SCHEMA = _schema([
    ("VAERS_ID", LongType()), ("VAX_TYPE", _S), ("VAX_MANU", _S), ("VAX_LOT", _S),
    ("VAX_DOSE_SERIES", _S), ("VAX_ROUTE", _S), ("VAX_SITE", _S), ("VAX_NAME", _S),
])

SYMPTOMS_SCHEMA = _schema([
    ("VAERS_ID", LongType()),
    ("SYMPTOM1", _S), ("SYMPTOMVERSION1", DoubleType()),
    ("SYMPTOM2", _S), ("SYMPTOMVERSION2", DoubleType()),
    ("SYMPTOM3", _S), ("SYMPTOMVERSION3", DoubleType()),
    ("SYMPTOM4", _S), ("SYMPTOMVERSION4", DoubleType()),
    ("SYMPTOM5", _S), ("SYMPTOMVERSION5", DoubleType()),
])

REPORT_COLUMNS = tuple(f.name for f in REPORTS_SCHEMA.fields)
SYMPTOM_COLUMNS = ("SYMPTOM1", "SYMPTOM2", "SYMPTOM3", "SYMPTOM4", "SYMPTOM5")

SCHEMAS = {"case_reports": REPORTS_SCHEMA, "case_vaccines": VACCINES_SCHEMA,
           "case_symptoms": SYMPTOMS_SCHEMA}
