"""Schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

# Columns of the applicants table, in table order.
APPLICANT_COLUMNS = [
    "p_id", "program", "comments", "date_added", "url", "status", "term",
    "us_or_international", "gpa", "gre", "gre_v", "gre_aw", "degree",
    "llm_generated_program", "llm_generated_university",
]

SCORE_COLUMNS = ["gpa", "gre", "gre_v", "gre_aw"]

_DOUBLE = set(SCORE_COLUMNS)

APPLICANTS = T.StructType([
    T.StructField(c, T.LongType() if c == "p_id" else
                  T.DoubleType() if c in _DOUBLE else T.StringType(), c != "p_id")
    for c in APPLICANT_COLUMNS
])

APPLICANTS_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in APPLICANTS.fields)

# The twelve fields the page extractor produces, under the applicants column names.
EXTRACTED_COLUMNS = [
    "program", "comments", "date_added", "url", "status", "term",
    "us_or_international", "gpa", "gre", "gre_v", "gre_aw", "degree",
]

# Record keys of the two exported key sets, mapped to applicants columns.
STANDARD_KEYS = {
    "program": "program", "comments": "comments", "date_added": "date_added",
    "url": "url", "status": "status", "Term": "term",
    "US/International": "us_or_international", "Degree": "degree",
    "gpa": "gpa", "gre": "gre", "gre_v": "gre_v", "gre_aw": "gre_aw",
    "llm-generated-program": "llm_generated_program",
    "llm-generated-university": "llm_generated_university",
}

MASTER_KEYS = {
    "program": "program", "comments": "comments", "date_added": "date_added",
    "url": "url", "status": "status", "semester": "term",
    "applicant_type": "us_or_international", "degree": "degree",
    "gpa": "gpa", "gre_total": "gre", "gre_verbal": "gre_v", "gre_aw": "gre_aw",
    "llm-generated-program": "llm_generated_program",
    "llm-generated-university": "llm_generated_university",
}

# A record carrying any of these keys uses the master-copy key set.
MASTER_MARKERS = ["semester", "applicant_type", "gre_total", "gre_verbal", "degree"]
