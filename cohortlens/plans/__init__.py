"""The named analyses.

Every public function here takes ``(spark, folder)``, where ``folder`` holds the raw
``case_reports``, ``case_vaccines`` and ``case_symptoms`` tables, and returns a lazy
DataFrame (publishing analyses write their files first and return what they published).
"""
