"""Quality rules for texts: counts of words, symbols, stop words and lines, held against a table of thresholds.

The table becomes one projection of Spark's own functions.  A text is read once,
nothing is shuffled, and no rule looks at other rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space between words.
SPACE = r"\x20\x09-\x0D"
SYMBOLS = r"#*$%&|<>"
#: Frequent short words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it for was on with as be at by this "
    "der die das und ist in den von zu mit sich auf nicht ein eine für "
    "le la les de des et un une est dans que pour qui sur pas du "
    "el los las y en es un una que del por con para se no"
).split()
#: Words in a run that counts as repeated if it is found again in the text.
RUN = 3


class Rule(NamedTuple):
    """A text fails if `count` is less than `least` or more than `most` times `per`."""

    name: str
    count: str
    per: str
    least: float
    most: float


#: The ratios that ordinary prose keeps to.
RULES = (
    Rule("word length", "word_chars", "n_words", 2.5, 12.0),
    Rule("symbols", "n_symbols", "n_words", 0.0, 0.1),
    Rule("capitals", "n_capitals", "word_chars", 0.0, 0.5),
    Rule("stop words", "n_stop_words", "n_words", 0.05, 1.0),
    Rule("repeated lines", "n_dup_lines", "n_lines", 0.0, 0.5),
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _words_in_repeated_runs(words: Column) -> Column:
    """Number of words that lie in a run of RUN words found more than once."""

    def covered(sorted_runs: Column) -> Column:
        same = lambda run, i: F.coalesce(F.get(sorted_runs, i)["run"] == run["run"], F.lit(False))
        again = F.filter(sorted_runs, lambda run, i: same(run, i - 1) | same(run, i + 1))
        return F.size(F.array_distinct(F.flatten(F.transform(again, lambda run: F.sequence(run["at"], run["at"] + (RUN - 1))))))

    def repeated(runs: Column) -> Column:
        placed = F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at")))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(_let(F.sort_array(placed), covered))

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    runs = lambda h: F.transform(F.slice(h, 1, F.greatest(F.size(h) - (RUN - 1), F.lit(0))), lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, RUN)]))
    return _let(hashes, lambda h: _let(runs(h), repeated))


def count(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """One row per text with its other columns in `row` and these counts, 0 for a null or an empty text.

    `word_chars` are code points in words, `n_lines` lines that hold a word,
    `n_dup_lines` those of them that equal an earlier line, and `n_repeat_words`
    words in runs of three that the text holds more than once.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    words = F.array_remove(F.split(text, f"[{SPACE}]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    by_word = lambda w: F.struct(
        F.size(w).alias("n_words"),
        F.size(F.filter(w, lambda word: F.lower(word).isin(*STOP_WORDS))).alias("n_stop_words"),
        _words_in_repeated_runs(w).alias("n_repeat_words"),
    )
    by_line = lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))
    left = lambda dropped: F.char_length(F.regexp_replace(text, dropped, "")).cast("long")
    rows = docs.select(
        F.struct("*").alias("row"),
        _let(words, by_word).alias("w"),
        _let(lines, by_line).alias("l"),
        left(f"[{SPACE}]+").alias("word_chars"),
        left(f"[^{SYMBOLS}]+").alias("n_symbols"),
        left(r"\P{Lu}+").alias("n_capitals"),
    )
    numbers = [F.col(c).cast("long").alias(c[2:]) for c in ("w.n_words", "w.n_stop_words", "w.n_repeat_words", "l.n_lines", "l.n_dup_lines")]
    return rows.select("row", "word_chars", "n_symbols", "n_capitals", *numbers)


def failed_rules(rules: Sequence[Rule] = RULES) -> Column:
    """Names of the rules that a row of counts breaks, in the table's order; a text without words breaks none."""
    broken = [F.when((F.col(r.count) < r.least * F.col(r.per)) | (F.col(r.count) > r.most * F.col(r.per)), r.name) for r in rules]
    return F.filter(F.array(*broken), lambda name: name.isNotNull())
