"""Stored model replies: which texts a made-up model is asked about, and how often it is built."""

import json
import os
import tempfile

from admitlake.plans.inference import infer_missing_names
from admitlake.plans.standardize import conform_replies


def test_model_is_asked_only_about_texts_without_a_reply(spark):
    folder = tempfile.mkdtemp(prefix="inference-")
    log = os.path.join(folder, "log")

    def model():
        """Notes in a file when it is built and what it is asked; it has no usable answer to questions."""
        def note(*words):
            with open(log, "a", encoding="utf-8") as file:
                file.writelines(f"{os.getpid()} {word}\n" for word in words)

        def answer(prompts):
            texts = [json.loads(p)[-1]["content"] for p in prompts]
            note(*map(repr, texts))
            return ["?" if "?" in t else json.dumps({"standardized_program": t, "standardized_university": "Unknown"}) for t in texts]

        note("built")
        return answer

    old = [(4, "maths", '{"standardized_program": "Law"}'), (9, "maths", '{"standardized_program": "Mathematic"}'), (5, "unused", "x"), (6, "art, south", "no")]
    replies = os.path.join(folder, "replies")
    spark.createDataFrame(old, "reply_id bigint, program_text string, reply string").write.parquet(replies)
    programs = ["maths", "art, south", "physics", "physics", None, "what?, north"] + [f"subject {i}" for i in range(40)]
    applicants = spark.createDataFrame(list(enumerate(programs)), "p_id bigint, program string").repartition(16)
    names = spark.createDataFrame([(1, "Physics")], "line_no bigint, name string")
    runs = []
    for run in range(2):
        rows = infer_missing_names(applicants, replies, names.limit(0), names, model, os.path.join(folder, f"out{run}")).collect()
        runs.append({r.p_id: tuple(r)[1:] for r in rows})
    assert [runs[0][i] for i in range(6)] == [
        (False, "Mathematics", "Unknown"), (False, "Art", "South"), (True, "Physics", "Unknown"), (True, "Physics", "Unknown"),
        (True, "", "Unknown"), (True, "What?", "North")]
    assert runs[1] == {p_id: (False, *found) for p_id, (_, *found) in runs[0].items()} and len(runs[1]) == len(programs)
    with open(log, encoding="utf-8") as file:
        lines = file.read().splitlines()
    built = [line for line in lines if line.endswith("built")]
    assert len(built) == len(set(built))
    assert len(lines) - len(built) == 43
    stored = spark.read.parquet(replies)
    assert stored.count() == stored.select("reply_id").distinct().count() == 4 + 43


def test_replies_and_names_are_prepared_once(spark):
    """The names are joined from written tables: neither the parsing nor the title case is left in the plan."""
    replies = spark.createDataFrame([(1, "maths", '{"standardized_program": "Mathematic"}'), (2, "art, south", "no")],
                                    "reply_id bigint, program_text string, reply string")
    names = spark.createDataFrame([(1, "Physics")], "line_no bigint, name string")
    found = conform_replies(replies, names, names)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json" not in plan and "initcap" not in plan
    assert sorted(map(tuple, found.collect())) == [(1, "Mathematics", "Unknown"), (2, "Art", "South")]
