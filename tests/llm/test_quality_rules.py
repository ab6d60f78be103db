"""Quality rules against counts by plain loops, on texts made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tidemark.llm import quality_rules

PIECES = ["the", "The", "a#b", "<x>", "é", "été", "　", "\n", "\n\n", "\t", " \x0b", "und", "x\ny", "\x1c", "😀", "ÄÖ", "$"]


def plain(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    again = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines), len(lines) - len(set(lines)), len(again), sum(w.lower() in quality_rules.STOP_WORDS for w in words))


def test_counts(spark):
    pick = random.Random(5)
    texts = [pick.choice([" ", ""]).join(pick.choice(PIECES[: pick.randrange(2, 18)]) for _ in range(pick.randrange(60))) for _ in range(150)]
    texts += [None, "", " ", "a b c", "a a a a", "a b c a b c", "x " * 4000, "the cat sat " * 3 + "\n" + "w " * 2]
    docs = spark.createDataFrame([(i, t, 1, "w") for i, t in enumerate(texts)], "id int, text string, n_words int, row string")
    found = quality_rules.count(docs).select("row.id", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words").collect()
    assert {r.id: tuple(r)[1:] for r in found} == {i: plain(t) for i, t in enumerate(texts)}
    assert quality_rules.count(docs.limit(0)).count() == 0


def test_rules_name_what_is_wrong(spark):
    prose = "The rain was on the hill and it fell in the night as the wind turned. "
    texts = {
        prose: [], "": [], "Der Regen fiel in der Nacht auf das Dach und es war kalt.": [],
        prose.upper(): ["capitals"],
        "a# the$ b% of& c| and< ": ["symbols", "stop words"],
        "the same line of text\n" * 5: ["repeated lines"],
        "thequickbrownfox jumpedoverthelazydog": ["word length", "stop words"],
    }
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = quality_rules.count(docs).withColumn("failed", quality_rules.failed_rules()).select("row.text", "failed")
    assert {r.text: r.failed for r in found.collect()} == texts
    strict = [quality_rules.Rule("short", "n_words", "n_lines", 20, 99)]
    assert quality_rules.count(docs).where(F.size(quality_rules.failed_rules(strict)) > 0).count() == len(texts) - 1


def test_no_python_and_no_shuffle(spark):
    docs = spark.createDataFrame([("a",)], "text string")
    plan = quality_rules.count(docs).withColumn("failed", quality_rules.failed_rules())._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
