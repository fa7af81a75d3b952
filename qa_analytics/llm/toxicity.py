"""Toxicity by a weighted finite-state grammar over clauses.

Every word is read as a symbol: insult, threat, target, negation, report or
plain word. Small transducers then rewrite the symbols of a clause one after
another, and are composed into a single machine beforehand:

* negation weakens an insult that soon follows "not", and cancels a threat;
* reported speech does the same to what follows "said" or "wrote";
* the insult and threat grammar gives each remaining match a weight, higher when
  a target such as "you" stands close by; a threat counts only with a target.

The insult words come from labelled documents: the word forms and word stems
that together cover the toxic ones and rarely occur in others. A logistic curve
over the clause scores gives the probability.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qa_analytics.llm.common import bounded_sample, fit_logistic, fold, sigmoid, stored
from qa_analytics.sources.tables import load

#: Labelled documents of each class that the lexicon and the curve are fitted on.
SAMPLE_PER_CLASS = 5000
#: A toxic document should hold this many lexicon patterns before it stops counting.
COVER = 3
THRESHOLD = 0.7
STEMS = (4, 5, 6, 7)

# General words of the grammar in English, German, French and Spanish.
THREATS = "kill hurt destroy beat burn töten schlagen tuer frapper matar golpear".split()
TARGETS = "you your yourself they them du dich dir ihr euch tu toi vous te ti usted ustedes".split()
NEGATIONS = "not never no nicht nie kein keine ne jamais nunca".split()
REPORTS = "said says wrote claimed quoted sagte schrieb dit écrit dijo escribió".split()

_WORD = re.compile(r"[^\W\d_]+")
_CLAUSE = re.compile(r"([.,;:!?\n]+)")


@dataclass
class Transducer:
    """Deterministic weighted transducer; symbols without an arc pass unchanged to ``otherwise``."""

    arcs: dict[tuple[int, str], tuple[int, str, float]] = field(default_factory=dict)
    otherwise: dict[int, int] = field(default_factory=dict)

    def step(self, state: int, symbol: str) -> tuple[int, str, float]:
        return self.arcs.get((state, symbol)) or (self.otherwise.get(state, state), symbol, 1.0)


SYMBOLS = ("insult", "threat", "target", "negation", "report", "word")


#: Place of the reported-speech machine, which a comma or colon does not reset: he said, "...".
REPORT = 1


def after_comma(states: tuple) -> tuple:
    """The states in which the next clause of a sentence starts."""
    return tuple(state if i == REPORT else 0 for i, state in enumerate(states))


def compose(machines: list[Transducer]) -> dict[tuple, dict[str, tuple[tuple, str, float]]]:
    """One table of all state tuples that can be reached: symbol -> (next states, output, weight)."""
    start = (0,) * len(machines)
    table: dict[tuple, dict[str, tuple[tuple, str, float]]] = {}
    todo = [start]
    while todo:
        states = todo.pop()
        if states in table:
            continue
        table[states] = {}
        for symbol in SYMBOLS:
            out, weight, after = symbol, 1.0, []
            for machine, state in zip(machines, states):
                state, out, w = machine.step(state, out)
                weight *= w
                after.append(state)
            table[states][symbol] = (tuple(after), out, weight)
            todo += [tuple(after), after_comma(tuple(after))]
    return table


def _scope(opener: str, reach: int, weight: float) -> Transducer:
    """Weakens insults and cancels threats up to ``reach`` words after the opening symbol."""
    t = Transducer()
    for state in range(reach + 1):
        t.arcs[state, opener] = (reach, "word", 1.0)
        t.otherwise[state] = max(0, state - 1)
        if state:
            t.arcs[state, "insult"] = (state - 1, "insult", weight)
            t.arcs[state, "threat"] = (state - 1, "word", 1.0)
    return t


def _matches() -> Transducer:
    """Outputs "match" for insults, more strongly after a target, and for threats beside one.

    States 1 to 3 remember a target, 4 and 5 a threat that still waits for one.
    """
    t = Transducer(otherwise={5: 4, 4: 0, 3: 2, 2: 1, 1: 0})
    for state in range(6):
        target, waiting = state in (1, 2, 3), state > 3
        t.arcs[state, "target"] = (3, "match" if waiting else "word", 1.5)
        t.arcs[state, "insult"] = (state, "match", 1.5 if target else 1.0)
        t.arcs[state, "threat"] = (state, "match", 1.5) if target else (5, "word", 1.0)
    return t


GRAMMAR = compose([_scope("negation", 3, 0.3), _scope("report", 8, 0.5), _matches()])


class Lexicon(dict):
    """Word -> (symbol, weight), with stems looked up once per distinct word."""

    def __init__(self, insults: dict[str, float]) -> None:
        super().__init__()
        self._insults = insults
        self._fixed = {
            w: (symbol, 1.0)
            for symbol, words in (
                ("threat", THREATS), ("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS),
            )
            for w in words
        }

    def __missing__(self, word: str) -> tuple[str, float]:
        if len(self) > 500_000:
            self.clear()
        weight = max((self._insults.get(p, 0.0) for p in patterns(word)), default=0.0)
        self[word] = found = ("insult", weight) if weight else self._fixed.get(word, ("word", 0.0))
        return found


def patterns(word: str) -> list[str]:
    """The word itself and its longer stems, marked by a trailing asterisk."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) >= n)]


def clause_scores(text: str, lexicon: Lexicon) -> list[float]:
    """Scores of the clauses in which the grammar matches."""
    text = text.lower()
    heard = {lexicon[w][0] for w in set(_WORD.findall(text))}
    if "insult" not in heard and "threat" not in heard:
        return []
    out, state = [], (0, 0, 0)
    parts = _CLAUSE.split(text)
    for clause, mark in zip(parts[::2], [*parts[1::2], ""]):
        score = 0.0
        for symbol, lexical in [lexicon[w] for w in _WORD.findall(clause)]:
            state, result, weight = GRAMMAR[state][symbol]
            if result == "match":
                score += weight * lexical
        if score:
            out.append(score)
        state = after_comma(state) if mark.strip(",:") == "" else (0, 0, 0)
    return out


def document_features(text: str | None, lexicon: Lexicon) -> list[float]:
    """Total, strongest and number of matched clauses, and total by length."""
    scores = clause_scores(text or "", lexicon)
    if not scores:
        return [0.0] * 4
    total = sum(scores)
    return [np.log1p(total), min(max(scores), 5.0), np.log1p(len(scores)), min(10.0, 1000 * total / len(text))]


def _pattern_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for text, label in zip(b["text"], b["label"]):
            words = set(_WORD.findall((text or "").lower()))
            seen[int(label)].update({p for w in words for p in patterns(w)})
        out = pd.DataFrame({"toxic": pd.Series(seen[1], dtype="int64"), "clean": pd.Series(seen[0], dtype="int64")})
        yield out.fillna(0).astype("int64").rename_axis("pattern").reset_index()


def least_gain(toxic_docs: int) -> int:
    """How many more toxic documents a pattern must cover to enter the lexicon."""
    return max(3, toxic_docs // 500)


def _cover(found: pd.DataFrame, clean_docs: int) -> dict[str, float]:
    """Patterns that between them cover the toxic documents, dearer the more clean ones they hit."""
    toxic = found[found["label"] == 1]["hits"].tolist()
    in_toxic: dict[str, set[int]] = {}
    for i, hits in enumerate(toxic):
        for p in hits:
            in_toxic.setdefault(p, set()).add(i)
    in_clean = Counter(p for hits in found[found["label"] == 0]["hits"] for p in hits)
    need = np.full(len(toxic), COVER)
    least = least_gain(len(toxic))
    lexicon: dict[str, float] = {}

    def gain(p: str) -> float:
        return sum(need[list(in_toxic[p])] > 0) - 2 * len(toxic) * in_clean[p] / max(1, clean_docs)

    # Gains only fall while documents get covered, so a pattern whose gain is still the best of all is next.
    queue = [(-gain(p), len(p), p) for p in in_toxic]
    heapq.heapify(queue)
    while queue:
        _, size, best = heapq.heappop(queue)
        now = gain(best)
        if now < least:
            continue
        if queue and (-now, size, best) > queue[0]:
            heapq.heappush(queue, (-now, size, best))
            continue
        docs = in_toxic[best]
        rate = (len(docs) + 0.5) / len(toxic), (in_clean[best] + 0.5) / max(1, clean_docs)
        lexicon[best] = float(np.clip(np.log(rate[0] / rate[1]) / 4, 0.1, 1.5))
        need[list(docs)] -= 1
    return lexicon


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Callable[[str | None], float]:
    """Learns the lexicon and the curve from labelled documents; returns text -> probability.

    ``labels(doc_id, toxic)`` should hold only rows that may be learned from. At
    most ``per_class`` documents of each class are used. Without any toxic one,
    every text scores zero.
    """
    sample = stored(bounded_sample(labels, docs, "toxic", per_class), "toxicity-sample")
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if not sizes.get(1):
        return lambda text: 0.0
    gain = F.col("toxic") - F.col("clean") * (2 * sizes[1] / max(1, sizes.get(0, 0)))
    counts = sample.mapInPandas(_pattern_counts, "pattern string, toxic long, clean long").groupBy("pattern").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    # The labelled sample is bounded, and so are the patterns that it has often enough.
    best = {r["pattern"] for r in counts.where(gain >= least_gain(sizes[1])).select("pattern").collect()}

    def hits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            words = (set(_WORD.findall((t or "").lower())) for t in b["text"])
            yield pd.DataFrame({
                "label": b["label"], "hits": [list({p for w in ws for p in patterns(w)} & best) for ws in words]
            })

    insults = _cover(sample.mapInPandas(hits, "label int, hits array<string>").toPandas(), sizes.get(0, 0))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon = Lexicon(insults)
        for b in batches:
            yield pd.DataFrame({"label": b["label"], "x": [document_features(t, lexicon) for t in b["text"]]})

    seen = sample.mapInPandas(features, "label int, x array<double>").toPandas()
    weights = fit_logistic(np.stack(seen["x"].to_numpy()), seen["label"].to_numpy(dtype=float))
    lexicon = Lexicon(insults)
    return lambda text: float(sigmoid(np.dot(document_features(text, lexicon), weights[:-1]) + weights[-1]))


def score_column(score: Callable[[str | None], float], text: str = "text"):
    """The fitted score of a text column; null and empty texts are scored as texts without matches."""

    @F.pandas_udf("double")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([score(t) for t in texts], dtype="float64")

    return run(F.col(text))


def learnable(labels: DataFrame) -> DataFrame:
    """Labels outside the held-out third."""
    return labels.where(fold(F.col("doc_id"), 3) != 1)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; the curve never sees the held-out third of the labels."""
    docs = load(spark, sf_dir, "documents")
    score = fit_toxicity(docs, learnable(load(spark, sf_dir, "labels")))
    scored = docs.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), score_column(score).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
