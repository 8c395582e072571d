"""Name standardization: title case, rule split, aliases, dictionary matching."""

from difflib import SequenceMatcher

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from admitlake.functions.text import strip_ws, title_case, unicode_title_case
from admitlake.operators import standardize as S

ALPHABET = "abcXYZ éÉüß中-'., 0123\t"


def title_model(text: str) -> str:
    """The title-case rule: a letter after a non-letter (or first) is raised, other letters lowered."""
    out, prev_letter = [], False
    for ch in text:
        if ch.isalpha():
            up = ch.upper()
            out.append(ch.lower() if prev_letter else (up if len(up) == 1 else ch))
            prev_letter = True
        else:
            out.append(ch)
            prev_letter = False
    return "".join(out)


def _column(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    return [r[0] for r in df.select(fn(F.col("t"))).orderBy("i").collect()] if values else []


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=25), min_size=1, max_size=30))
def test_title_case_follows_the_letter_rule(spark, texts):
    assert _column(spark, texts, title_case) == [title_model(t) for t in texts]


def test_title_case_examples(spark):
    got = _column(spark, ["urbana-champaign", "McGill", "st. mary's", "university Of x"], title_case)
    assert got == ["Urbana-Champaign", "Mcgill", "St. Mary'S", "University Of X"]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet=" \t\n  ab", max_size=12), min_size=1, max_size=30))
def test_strip_matches_python(spark, texts):
    assert _column(spark, texts, strip_ws) == [t.strip() for t in texts]


def _split(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "program string")
    return {r.program_text: (r.program, r.university)
            for r in S.split_program_university(df, "program").collect()}


def test_rule_split(spark):
    got = _split(spark, ["Fine Art, McGill University", "Mathematic @ ubc",
                         "info studies at uoft", "Mathematics", None, " ,Physics,  North  Field Univ, Main, ",
                         "Art, U.B.C.", "Law, mcg."])
    assert got["Fine Art, McGill University"] == ("Fine Art", "Mcgill University")
    assert got["Mathematic @ ubc"] == ("Mathematic", "University of British Columbia")
    assert got["info studies at uoft"] == ("Info Studies", "Uoft")
    assert got["Mathematics"] == ("Mathematics", "Unknown")
    assert got[""] == ("", "Unknown")
    assert got[" ,Physics,  North  Field Univ, Main, "] == ("Physics", "North Field Univ")
    assert got["Art, U.B.C."] == ("Art", "University of British Columbia")
    assert got["Law, mcg."] == ("Law", "Mcgill University")


def _dictionary(spark, names):
    return spark.createDataFrame([(i, n) for i, n in enumerate(names, 1)], "line_no bigint, name string")


UNIVERSITIES = ["McGill University", "University of British Columbia", "University of Toronto",
                "  Northfield University\t", "", "Northfield University", "Southfield University"]
PROGRAMS = ["Information Studies", "Mathematics", "Computer Science"]


def test_standardize_texts_by_rules(spark):
    """Expected names worked out by hand from the rules, with a five-name dictionary."""
    texts = spark.createDataFrame([(t,) for t in [
        "Fine Art, McGill University", "Physics, University Of British Columbia",
        "Mathematic @ ubc", "info studies at uoft", "Mathematics", "Comp Science, Northfeld University"]],
        "program_text string")
    got = {r.program_text: (r.llm_generated_program, r.llm_generated_university) for r in
           S.standardize_texts(texts, _dictionary(spark, UNIVERSITIES), _dictionary(spark, PROGRAMS)).collect()}
    assert got["Fine Art, McGill University"] == ("Fine Art", "McGill University")
    assert got["Physics, University Of British Columbia"] == ("Physics", "University of British Columbia")
    assert got["Mathematic @ ubc"] == ("Mathematics", "University of British Columbia")
    assert got["info studies at uoft"] == ("Information Studies", "University of Toronto")
    assert got["Mathematics"] == ("Mathematics", "Unknown")
    assert got["Comp Science, Northfeld University"] == ("Computer Science", "Northfield University")


def brute_best(name, candidates, cutoff):
    best = None
    for c in candidates:
        score = SequenceMatcher(None, c, name, autojunk=False).ratio()
        if score >= cutoff and (best is None or (score, c) > best):
            best = (score, c)
    return best


WORDS = ["North", "South", "field", "Univ", "University", "of", "Tech", "State", "Saint", "Mary's", "é"]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.lists(st.sampled_from(WORDS), min_size=1, max_size=4).map(" ".join),
                min_size=3, max_size=12, unique=True),
       st.lists(st.tuples(st.integers(0, 11), st.integers(0, 30), st.sampled_from(["", "x", "e", " "])),
                min_size=1, max_size=25))
def test_fuzzy_match_equals_brute_force(spark, dictionary, edits):
    names = set()
    for k, pos, ins in edits:
        base = dictionary[k % len(dictionary)]
        p = pos % (len(base) + 1)
        names.add(base[:p] + ins + base[p + 1:])
    names.add("")
    df = spark.createDataFrame([(n,) for n in sorted(names)], "name string")
    for cutoff in (0.84, 0.86):
        got = {r.name: (r.best_match, r.score) for r in
               S.best_matches(df, _dictionary(spark, dictionary), cutoff).collect()}
        for n in names:
            want = brute_best(n, dictionary, cutoff) if n else None
            if want is None:
                assert got[n] == (None, None), n
            else:
                assert got[n][0] == want[1] and abs(got[n][1] - want[0]) < 1e-12, n


def test_aliases_and_fixes(spark):
    df = spark.createDataFrame([("Mathematic, mcgill",), ("Info Studies, u.b.c",), ("Art, Mcgill University",),
                                ("Law, UofT",), ("Music",)], "program string")
    got = {(r.kind, r.name): r.fixed_name for r in S.apply_aliases(df).collect()}
    assert got[("program", "Mathematic")] == "Mathematics"
    assert got[("program", "Info Studies")] == "Information Studies"
    assert got[("university", "mcgill")] == "McGill University"
    assert got[("university", "u.b.c")] == "University of British Columbia"
    assert got[("university", "Mcgill University")] == "McGill University"
    assert got[("university", "UofT")] == "University of Toronto"
    assert ("university", "Music") not in got


def test_title_case_keeps_the_length(spark):
    rows = spark.createDataFrame([("x\u0130x straSSE",), ("\u0130X",)], "name string").select(title_case(F.col("name"))).collect()
    assert [r[0] for r in rows] == ["X\u0130x Strasse", "\u0130x"]


def test_full_title_case_is_that_of_python(spark):
    """Words made up to show every rule: letters without case, longer forms, final sigma, digraphs."""
    words = ["x中y", "ßx", "aİ", "ΑΣ", "ΑΣ ΒΣ. Σ", "urbana-champaign", "McGill", "st. mary's", "ǆa", "ŉx", "ﬁt", "İX", "ᾳ", "ⅷ", ""]
    want = ["X中Y", "Ssx", "Ai̇", "Ας", "Ας Βς. Σ", "Urbana-Champaign", "Mcgill", "St. Mary'S"]
    assert _column(spark, words, unicode_title_case) == [w.title() for w in words]
    assert [w.title() for w in words[:8]] == want
