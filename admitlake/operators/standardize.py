"""Name standardization: rule split, aliases, title case and dictionary matching.

All work runs on distinct strings and is joined back, so a name repeated a
million times is standardized once. The dictionaries are small, hand-kept
tables; they are broadcast only after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.similarity import similarity
from ..functions.sizing import bounded_broadcast
from ..functions.text import collapse_ws, full_match_ci, lower_of, strip_chars, strip_ws, title_case, unicode_title_case
from ..session import materialize, ship_package
from ..sources.dictionaries import clean_names

UNIVERSITY_CUTOFF = 0.86
PROGRAM_CUTOFF = 0.84
UNKNOWN = "Unknown"

# University abbreviations, tried in order; the first full case-insensitive match wins.
UNIVERSITY_ALIASES = [
    ("mcg(\\.|ill)?", "McGill University"),
    ("(ubc|u\\.?b\\.?c\\.?)", "University of British Columbia"),
    ("uoft", "University of Toronto"),
]

# Exact, case-sensitive spelling fixes of university names.
UNIVERSITY_FIXES = {
    "McGiill University": "McGill University",
    "Mcgill University": "McGill University",
    "University Of British Columbia": "University of British Columbia",
}

# Exact, case-sensitive spelling fixes of program names.
PROGRAM_FIXES = {
    "Mathematic": "Mathematics",
    "Info Studies": "Information Studies",
}

# Expansions the rule split applies to the university part (full match, any case).
SPLIT_UNIVERSITY_EXPANSIONS = [
    ("mcg(ill)?(\\.)?", "McGill University"),
    ("(ubc|u\\.?b\\.?c\\.?|university of british columbia)", "University of British Columbia"),
]

# Separators between the program and the university in free text.
SPLIT_PATTERN = ",| at | @ "


def _lookup(col: Column, mapping: dict[str, str]) -> Column:
    table = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(table, col), col)


def _first_alias(col: Column, aliases: list[tuple[str, str]]) -> Column:
    out = None
    for pattern, full in aliases:
        cond = full_match_ci(col, pattern)
        out = F.when(cond, F.lit(full)) if out is None else out.when(cond, F.lit(full))
    return out.otherwise(col)


def fix_university(col: Column) -> Column:
    """Aliases (first full match wins), then exact spelling fixes."""
    return _lookup(_first_alias(col, UNIVERSITY_ALIASES), UNIVERSITY_FIXES)


def fix_program(col: Column) -> Column:
    """Exact spelling fixes of program names."""
    return _lookup(col, PROGRAM_FIXES)


def university_title(col: Column) -> Column:
    """Title case with the whole word "Of" lowered."""
    return lower_of(unicode_title_case(col))


def with_split(df: DataFrame, text: str, program: str = "program", university: str = "university") -> DataFrame:
    """``df`` with the rule split of column ``text`` added as ``program`` and ``university``.

    White space runs become one space, the text is stripped of spaces and then
    of commas at both ends, split on ",", " at " or " @ ", parts are stripped and
    empty ones dropped; the first two parts are kept. The university part gets
    the McGill and UBC expansions, both are title-cased (universities with
    "of"), and a missing university becomes "Unknown". NULL is taken as ''.

    The steps are separate projections, so the optimizer keeps each costly
    intermediate (the cleaned text, its parts) as one column instead of
    inlining it into every expression that reads it.
    """
    cols = df.columns
    s = strip_chars(strip_ws(collapse_ws(F.coalesce(F.col(text), F.lit("")))), ",")
    parts = F.filter(F.transform(F.split(s, SPLIT_PATTERN), strip_ws), lambda p: p != "")
    staged = df.select(*cols, parts.alias("_parts"))
    staged = staged.select(*cols, F.coalesce(F.get("_parts", 0), F.lit("")).alias("_p"),
                           F.coalesce(F.get("_parts", 1), F.lit("")).alias("_u"))
    staged = staged.select(*cols, "_p", _first_alias(F.col("_u"), SPLIT_UNIVERSITY_EXPANSIONS).alias("_u"))
    return staged.select(*cols, title_case(F.col("_p")).alias(program),
                         F.when(F.col("_u") == "", F.lit(UNKNOWN)).otherwise(lower_of(title_case(F.col("_u"))))
                         .alias(university))


def split_program_university(texts: DataFrame, column: str = "program_text") -> DataFrame:
    """(program_text, program, university) per distinct text, NULL taken as ''."""
    distinct = texts.select(F.coalesce(F.col(column), F.lit("")).alias("program_text")).distinct()
    return with_split(distinct, "program_text")


def best_matches(names: DataFrame, dictionary: DataFrame, cutoff: float) -> DataFrame:
    """Closest dictionary entry for each distinct ``name`` at or above ``cutoff``.

    Returns (name, best_match, score); both are NULL when nothing qualifies or the
    name is ''. Ties go to the greatest candidate string.

    Candidate pairs come from an equi-join on candidate length: a ratio of at
    least ``cutoff`` needs 2 min(len) / sum(len) >= cutoff, which bounds the
    candidate length to a band around the name's length. Pairs then pass an
    edit-distance bound computed in the JVM (levenshtein <= (1 - cutoff) x sum(len),
    implied by the ratio), and only the survivors are scored in Python.
    Both bounds are necessary conditions, so no true match is lost.
    """
    ship_package(names.sparkSession)
    eps = 1e-9
    low = (2.0 - cutoff) / cutoff
    high = cutoff / (2.0 - cutoff)
    query = (names.select("name").where(F.col("name").isNotNull() & (F.col("name") != "")).distinct()
             .withColumn("n_len", F.length("name")))
    banded = query.withColumn("c_len", F.explode(F.sequence(
        F.ceil(F.col("n_len") * F.lit(high) - F.lit(eps)).cast("int"),
        F.floor(F.col("n_len") * F.lit(low) + F.lit(eps)).cast("int"))))
    cands = bounded_broadcast(
        clean_names(dictionary).select(F.col("name").alias("candidate"),
                                       F.length("name").alias("c_len")))
    pairs = banded.join(cands, "c_len")
    budget = F.floor((F.col("n_len") + F.col("c_len")) * F.lit(1.0 - cutoff) + F.lit(eps)).cast("int")
    close = pairs.where(F.call_function("levenshtein", F.col("candidate"), F.col("name"), budget) >= 0)
    scored = (close.select("name", "candidate", similarity(F.col("candidate"), F.col("name")).alias("score"))
              .where(F.col("score") >= F.lit(cutoff)))
    best = scored.groupBy("name").agg(F.max(F.struct("score", "candidate")).alias("b"))
    return (names.select("name").distinct().join(best, "name", "left")
            .select("name", F.col("b.candidate").alias("best_match"), F.col("b.score").alias("score")))


def _conform(prepared: DataFrame, dictionary: DataFrame, cutoff: float) -> DataFrame:
    """(name, p) -> (name, p, normalized): exact dictionary name, else best fuzzy match, else p.

    The prepared names are read several times below, so they are written once.
    """
    canon = bounded_broadcast(clean_names(dictionary).select(F.col("name").alias("p"),
                                                             F.lit(True).alias("exact")))
    flagged = materialize(prepared.join(canon, "p", "left"), "prepared_names")
    misses = flagged.where(F.col("exact").isNull()).select(F.col("p").alias("name")).distinct()
    fuzzy = best_matches(misses, dictionary, cutoff).select(F.col("name").alias("p"), "best_match")
    return (flagged.join(fuzzy, "p", "left")
            .select("name", "p", F.when(F.col("exact"), F.col("p"))
                    .otherwise(F.coalesce(F.col("best_match"), F.col("p"))).alias("normalized")))


def normalize_program(names: DataFrame, programs: DataFrame, column: str = "name",
                      cutoff: float = PROGRAM_CUTOFF) -> DataFrame:
    """(name, normalized) per distinct program name (NULL as ''): strip, fixes,
    title case, then exact dictionary name, best fuzzy match, or the cleaned name."""
    distinct = names.select(F.coalesce(F.col(column), F.lit("")).alias("name")).distinct()
    prepared = distinct.select("name", unicode_title_case(fix_program(strip_ws(F.col("name")))).alias("p"))
    return _conform(prepared, programs, cutoff).select("name", "normalized")


def normalize_university(names: DataFrame, universities: DataFrame, column: str = "name",
                         cutoff: float = UNIVERSITY_CUTOFF) -> DataFrame:
    """(name, normalized) per distinct university name (NULL as ''): strip, aliases,
    fixes, title case with "of", then exact name, best fuzzy match, the cleaned
    name, or "Unknown" when it is empty."""
    distinct = names.select(F.coalesce(F.col(column), F.lit("")).alias("name")).distinct()
    fixed = fix_university(strip_ws(F.col("name")))
    prepared = distinct.select("name", F.when(fixed == "", fixed).otherwise(university_title(fixed)).alias("p"))
    out = _conform(prepared, universities, cutoff)
    return out.select("name", F.when(F.col("normalized") == "", F.lit(UNKNOWN))
                      .otherwise(F.col("normalized")).alias("normalized"))


def standardize_texts(texts: DataFrame, universities: DataFrame, programs: DataFrame,
                      column: str = "program_text") -> DataFrame:
    """(program_text, llm_generated_program, llm_generated_university) per distinct text
    by the rules alone: split, then conform each part to its dictionary."""
    split = materialize(split_program_university(texts, column), "split_names")
    progs = normalize_program(split.select(F.col("program").alias("name")), programs)
    unis = normalize_university(split.select(F.col("university").alias("name")), universities)
    return (split.join(progs.withColumnRenamed("name", "program"), "program", "left")
            .withColumnRenamed("normalized", "llm_generated_program")
            .join(unis.withColumnRenamed("name", "university"), "university", "left")
            .withColumnRenamed("normalized", "llm_generated_university")
            .select("program_text", "llm_generated_program", "llm_generated_university"))


def standardize_records(records: DataFrame, universities: DataFrame, programs: DataFrame,
                        key: str = "p_id", text: str = "program") -> DataFrame:
    """Canonical program and university for every record, by rules, from its program text.

    Distinct texts are standardized once and joined back on the text, so identical
    texts always get identical names. All rows are kept.
    """
    keyed = records.select(key, F.coalesce(F.col(text), F.lit("")).alias("program_text"))
    mapping = standardize_texts(keyed.select("program_text"), universities, programs)
    return keyed.join(mapping, "program_text", "left").select(
        key, "llm_generated_program", "llm_generated_university")


def apply_aliases(program_texts: DataFrame, column: str = "program") -> DataFrame:
    """(kind, name, fixed_name) for the distinct stripped parts before ('program') and
    after ('university') the first comma of each text."""
    t = F.col(column)
    parts = program_texts.where(t.isNotNull()).select(
        F.array(F.struct(F.lit("program").alias("kind"), strip_ws(F.substring_index(t, ",", 1)).alias("name")),
                F.when(t.contains(","), F.struct(
                    F.lit("university").alias("kind"),
                    strip_ws(F.expr(f"substring({column}, instr({column}, ',') + 1)")).alias("name"))))
        .alias("parts"))
    distinct = parts.select(F.inline(F.filter("parts", lambda p: p.isNotNull()))).distinct()
    return distinct.select("kind", "name", F.when(F.col("kind") == "university", fix_university(F.col("name")))
                           .otherwise(fix_program(F.col("name"))).alias("fixed_name"))


def title_case_names(names: DataFrame, column: str = "program") -> DataFrame:
    """(name, title, university_title) per distinct non-NULL name."""
    distinct = names.where(F.col(column).isNotNull()).select(F.col(column).alias("name")).distinct()
    return distinct.select("name", unicode_title_case(F.col("name")).alias("title"),
                           university_title(F.col("name")).alias("university_title"))


def exact_dictionary_match(names: DataFrame, dictionary: DataFrame, column: str = "name") -> DataFrame:
    """(name, in_dictionary) per distinct non-NULL name: exact, case-sensitive membership."""
    distinct = names.where(F.col(column).isNotNull()).select(F.col(column).alias("name")).distinct()
    canon = bounded_broadcast(clean_names(dictionary).select("name", F.lit(True).alias("hit")))
    return distinct.join(canon, "name", "left").select(
        "name", F.coalesce(F.col("hit"), F.lit(False)).alias("in_dictionary"))


def fuzzy_dictionary_match(names: DataFrame, dictionary: DataFrame, column: str = "name",
                           cutoff: float = UNIVERSITY_CUTOFF) -> DataFrame:
    """(name, best_match, score) per distinct non-NULL name not exactly in the dictionary."""
    misses = exact_dictionary_match(names, dictionary, column).where(~F.col("in_dictionary")).select("name")
    return best_matches(misses, dictionary, cutoff)


def unmatched_university_names(applicants: DataFrame, universities: DataFrame,
                               cutoff: float = UNIVERSITY_CUTOFF) -> DataFrame:
    """Stored university names missing from the dictionary, with row counts and a suggestion."""
    counts = (applicants.where(F.col("llm_generated_university").isNotNull())
              .groupBy("llm_generated_university").agg(F.count(F.lit(1)).alias("rows")))
    canon = bounded_broadcast(clean_names(universities).select(
        F.col("name").alias("llm_generated_university")))
    missing = counts.join(canon, "llm_generated_university", "left_anti")
    suggestions = best_matches(missing.select(F.col("llm_generated_university").alias("name")),
                               universities, cutoff)
    return (missing.join(suggestions.withColumnRenamed("name", "llm_generated_university"),
                         "llm_generated_university", "left")
            .select("llm_generated_university", "rows", F.col("best_match").alias("suggestion")))
