"""Quality filtering by rules that vote, weighed by their estimated accuracy."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fitrelay.llm.texts import map_texts
from fitrelay.session import cut_lineage

_SYMBOLS = re.compile(r"[#*$%&|<>]+")
FACTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_shouts")


def facts_of(text: str | None) -> tuple[int, ...]:
    """The counts named in FACTS for one whole text; NULL counts as empty."""
    text = text or ""
    words = text.encode().split()
    word_chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
    symbols = sum(map(len, _SYMBOLS.findall(text)))
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    repeats = 0
    threes = list(zip(words, words[1:], words[2:]))
    if len(set(threes)) < len(threes):
        times, covered = Counter(threes), 0
        for start, three in enumerate(threes):
            if times[three] > 1:
                repeats += start + 3 - max(start, covered)
                covered = start + 3
    return (len(words), word_chars, symbols, len(lines) - len(set(lines)), repeats,
            len(lines), text.count("!"))


FACT_TYPE = StructType([StructField(name, LongType()) for name in FACTS])


@F.pandas_udf(FACT_TYPE)
def text_facts(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([facts_of(text) for text in texts], columns=FACTS, dtype="int64")


def base_failed(facts: str = "facts") -> Column:
    """Too short to judge, or mostly repeated phrases."""
    return F.expr(f"{facts}.n_words < 50 OR 100 * {facts}.n_repeat_words > 50 * {facts}.n_words")


# Each rule votes 2 (good), 0 (bad) or 1 (abstains) on the facts ``f``.
RULES = {
    "word_length": "CASE WHEN f.word_chars BETWEEN 4 * f.n_words AND 7 * f.n_words THEN 2"
                   " WHEN f.word_chars BETWEEN 3 * f.n_words AND 9 * f.n_words THEN 1 ELSE 0 END",
    "symbols": "CASE WHEN 50 * f.n_symbols <= f.n_words THEN 2 WHEN 10 * f.n_symbols <= f.n_words THEN 1 ELSE 0 END",
    "repeated_lines": "CASE WHEN f.n_lines < 3 THEN 1 WHEN 10 * f.n_dup_lines <= f.n_lines THEN 2"
                      " WHEN 3 * f.n_dup_lines <= f.n_lines THEN 1 ELSE 0 END",
    "repeated_phrases": "CASE WHEN 10 * f.n_repeat_words <= f.n_words THEN 2"
                        " WHEN 4 * f.n_repeat_words <= f.n_words THEN 1 ELSE 0 END",
    "shouting": "CASE WHEN 50 * f.n_shouts <= f.n_words THEN 2 WHEN 10 * f.n_shouts <= f.n_words THEN 1 ELSE 0 END",
}

# Share of good texts that any rule may object to, even if no other rule ever agrees with it.
FALSE_ALARMS = 0.005


def votes(facts: str = "facts") -> Column:
    """All rules' votes as one number, base 3, the first rule last."""
    return F.expr(" + ".join(f"{3 ** at} * ({rule.replace('f.', facts + '.')})"
                             for at, rule in enumerate(RULES.values()))).cast("int")


@dataclass(frozen=True)
class RuleModel:
    """How often each rule votes each way on bad and good texts, and the share of good ones."""

    good_share: float
    vote_rates: np.ndarray  # [rule, vote, class]; class 1 is good

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Probability that a text with these votes is good."""
        cast = np.array([[pattern // 3 ** at % 3 for at in range(len(RULES))] for pattern in patterns])
        logs = np.log([1 - self.good_share, self.good_share]) + sum(
            np.log(self.vote_rates[at, cast[:, at]]) for at in range(len(RULES)))
        return 1 / (1 + np.exp(logs[:, 0] - logs[:, 1]))


def fit_rules(counts: dict[int, int], steps: int = 100) -> RuleModel:
    """Expectation-maximisation over the number of texts with each vote pattern.

    No labels are used.  It starts from "good unless some rule objects"; each
    step then re-estimates every rule from the current probabilities.  A rule is
    taken to be no worse than chance: it objects to good texts at most as often as
    to texts that another rule objects to.  Defects that never meet in one text
    thus stay defects, while a rule that objects at random is outvoted.
    """
    patterns = np.array(sorted(counts), int)
    weight = np.array([counts[pattern] for pattern in patterns], float)
    cast = np.array([[pattern // 3 ** at % 3 for at in range(len(RULES))] for pattern in patterns],
                    int).reshape(-1, len(RULES))
    objects = cast == 0
    good = np.where(objects.any(axis=1), 0.05, 0.95)
    doubted = objects.sum(axis=1, keepdims=True) > objects  # by another rule
    by_chance = np.maximum(weight @ (objects & doubted) / np.maximum(weight @ doubted, 1), FALSE_ALARMS)
    for _ in range(steps):
        mass = np.stack([weight * (1 - good), weight * good], axis=1)
        rates = np.stack([np.stack([mass[cast[:, at] == vote].sum(axis=0) for vote in range(3)]) + 0.1
                          for at in range(len(RULES))])
        rates /= rates.sum(axis=1, keepdims=True)
        rates[:, 0, 1] = np.minimum(rates[:, 0, 1], by_chance)
        model = RuleModel((mass[:, 1].sum() + 1) / (weight.sum() + 2), rates)
        if not len(patterns):
            break
        before, good = good, model.posterior(patterns)
        if np.abs(good - before).max() < 1e-6:
            break
    return model


def vote_counts(with_facts: DataFrame) -> dict[int, int]:
    """Texts per vote pattern, at most 3 to the number of rules, without those that fail outright."""
    return {row[0]: row[1] for row in with_facts.where(~base_failed()).groupBy(votes()).count().collect()}


def judge(with_facts: DataFrame, model: RuleModel) -> DataFrame:
    """Add ``base_failed``, ``good_probability`` and ``kept`` to rows with ``facts``.

    Texts that fail outright have probability 0; others are kept from 0.5 on.
    """
    every = model.posterior(np.arange(3 ** len(RULES)))
    chance = F.element_at(F.array(*[F.lit(float(p)) for p in every]), votes() + 1)
    return (with_facts.withColumn("base_failed", base_failed())
            .withColumn("good_probability", F.when(F.col("base_failed"), 0.0).otherwise(chance))
            .withColumn("kept", F.col("good_probability") >= 0.5))


def with_facts(docs: DataFrame) -> DataFrame:
    """``text`` with its ``facts``, and all other columns of ``docs`` as ``row``."""
    docs = docs.select(F.struct(*[name for name in docs.columns if name != "text"]).alias("row"), "text")

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = zip(*map(facts_of, batch.column("text").to_pylist()))
        facts = pa.StructArray.from_arrays([pa.array(values, pa.int64()) for values in counts], names=FACTS)
        return pa.RecordBatch.from_arrays([*batch.columns, facts], names=["row", "text", "facts"])

    return map_texts(docs, StructType([*docs.schema, StructField("facts", FACT_TYPE)]), count)


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` judged good, with their columns unchanged.

    Every text is looked at once and written with its facts, as votes must be counted
    over all texts before the first can be judged.  Texts are never shuffled.  NULL and
    short texts go.
    """
    held = cut_lineage(with_facts(docs), "text_facts")
    return judge(held, fit_rules(vote_counts(held))).where("kept").select("row.*", "text").select(*docs.columns)
