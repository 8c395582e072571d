"""Names for whole-job tests, which check that every row carries the names its text gets on its own.

The rules behind the names are tested by themselves, on texts built from known names
and on hand-worked cases.
"""

from admitlake.operators import standardize as S


def _frame(spark, values, column):
    return spark.createDataFrame([(v,) for v in sorted(set(values))], f"{column} string")


def standard_names(spark, texts, universities, programs):
    """Program and university for each text."""
    rows = S.standardize_texts(_frame(spark, texts, "program_text"), universities, programs).collect()
    return {r.program_text: (r.llm_generated_program, r.llm_generated_university) for r in rows}


def split_names(spark, texts):
    """Program and university part of each text, before they are matched with a dictionary."""
    rows = S.split_program_university(_frame(spark, texts, "program_text")).collect()
    return {r.program_text: (r.program, r.university) for r in rows}


def conformed(spark, names, dictionary, conform):
    """What ``conform`` makes of each name."""
    return {r.name: r.normalized for r in conform(_frame(spark, names, "name"), dictionary).collect()}
