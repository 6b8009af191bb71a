"""A toxicity score for texts, learned from votes of word and pattern rules."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.common import append_columns, column, map_texts, materialize

WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 5, 6)
# Words of abuse by language, as voters that need no labels: insults, contempt, threats and coarse words.
ABUSE = {
    "en": "idiot idiots stupid moron morons loser losers scum trash garbage worthless pathetic disgusting clown dumb dumbass fool imbecile cretin "
          "retard retarded vermin filth filthy pig pigs bastard bastards bitch slut whore freak creep lowlife degenerate parasite coward liar ugly "
          "asshole crap bullshit shit fuck fucking damn hate kill",
    "es": "idiota idiotas estúpido estúpida imbécil tonto tonta basura escoria inútil patético asqueroso cerdo cabrón puta mierda maldito payaso cobarde odio",
    "fr": "idiote imbécile crétin débile connard connasse salaud salope ordure merde pute minable dégoûtant raclure bouffon abruti haine",
    "de": "idioten dumm dummkopf trottel abschaum müll wertlos erbärmlich widerlich arschloch schwein hure scheiße scheiss missgeburt versager feigling hass",
}
INSULTS = frozenset(word for words in ABUSE.values() for word in words.split())
# Turns of abuse, each looked for only in texts that hold one of its words (in front).
TURNS = (
    ("!threat", "will gonna going", re.compile(r"\b(?:i|we)(?:'ll| will| am going to|'m going to|'m gonna| gonna) (?:kill|hurt|find|beat|destroy|end) you\b")),
    ("!silencing", "shut gueule klappe maul cállate", re.compile(r"\b(?:shut (?:the \w+ )?up|ta gueule|halt die klappe|halt's maul|cállate)\b")),
    ("!sending away", "hell lost diablo enfer hölle", re.compile(r"\b(?:go to hell|get lost|vete al diablo|va en enfer|fahr zur hölle)\b")),
    ("!addressed", "you your you're du tu eres vous", re.compile(
        r"\b(?:you|you're|your|du|tu|eres|vous)\b(?: \w+){0,3} (?:" + "|".join(sorted(INSULTS)) + r")\b")),
)
TURNS = tuple((name, frozenset(words.split()), pattern) for name, words, pattern in TURNS)


def capitals(text: str, lower: str) -> int:
    """Capital letters in ``text``: the characters that lower-casing (``lower``) changes."""
    if len(text) != len(lower):
        return sum(map(str.isupper, text))
    codes = [np.frombuffer(t.encode("utf-32-le", "surrogatepass"), "<u4") for t in (text, lower)]
    return int(np.count_nonzero(codes[0] != codes[1]))


# Ways of writing that may go with abuse, from the text, its lower-cased form and its number of letters.
PATTERNS = (
    ("!shouting", lambda text, lower, letters: letters > 20 and 2 * capitals(text, lower) > letters),
    ("!exclaiming", lambda text, lower, letters: text.count("!!") > 2),
    ("!masking", lambda text, lower, letters: text.count("***") > 2),
)
WITHOUT_LABELS = INSULTS | {name for name, *_ in TURNS + PATTERNS}


def entries(text: str) -> set[str]:
    """What a lexicon may hold of ``text``: its words, and as ``stem-`` the beginnings of longer words."""
    words = set(WORD.findall(text.lower()))
    return words.union(*({w[:n] + "-" for w in words if len(w) > n} for n in STEMS))


def votes(text: str, stems: dict[int, frozenset], words: frozenset) -> set[str]:
    """The voters that find ``text`` toxic: entries of the lexicon, given by length of stem, turns and patterns."""
    lower = text.lower()
    every = WORD.findall(lower)
    own = set(every)
    found = own & words
    for n, lexicon in stems.items():
        if lexicon:
            found |= {s + "-" for s in {w[:n] for w in own if len(w) > n} & lexicon}
    found |= {name for name, hints, pattern in TURNS if not hints.isdisjoint(own) and pattern.search(lower)}
    letters = sum(map(len, every))
    return found | {name for name, holds in PATTERNS if holds(text, lower, letters)}


@dataclass(frozen=True)
class Model:
    """A linear classifier over voters: ``weights`` of those that vote, and ``bias``."""

    bias: float = -3.0
    weights: dict[str, float] = field(default_factory=lambda: dict.fromkeys(INSULTS, 3.0))

    def lexicon(self) -> tuple[dict[int, frozenset], frozenset]:
        stems = {n: frozenset(e[:-1] for e in self.weights if e.endswith("-") and len(e) == n + 1) for n in STEMS}
        return stems, frozenset(e for e in self.weights if e[-1] != "-" and e[0] != "!")

    def score(self, found: set[str]) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.bias + sum(self.weights.get(v, 0.0) for v in found), -30, 30))))


def label_model(cast: np.ndarray, marked: np.ndarray, rounds: int = 10, start: float = 0.95) -> np.ndarray:
    """How likely each row is toxic, from the votes of ``cast`` (rows x voters) and its label.

    A generative model: a row's hidden class decides how often each voter votes. A voter that is silent says nothing, as a
    word of one language can't speak for texts in another; only the label always votes. How often each is right comes
    from their agreement, by expectation maximisation, which starts from labels that are right with probability
    ``start``. Voters that agree within a class aren't independent: each counts by the inverse of its correlations with
    all, so that many stems of one word weigh as one.
    """
    likely = np.where(marked, start, 1 - start)
    for _ in range(rounds):
        toxic, clean = likely.sum() + 1, (1 - likely).sum() + 1
        hit, slip = ((p @ cast + 0.1) / n for p, n in ((likely, toxic), (1 - likely, clean)))
        rest = cast - np.outer(likely, hit) - np.outer(1 - likely, slip)
        rest /= np.sqrt((rest ** 2).sum(axis=0)) + 1e-9
        alike = 1 / np.maximum(1, np.clip(rest.T @ rest, 0, 1).sum(axis=1))
        right, wrong = (likely @ marked + start) / toxic, ((1 - likely) @ marked + 1 - start) / clean
        label = np.where(marked, np.log(right / wrong), np.log((1 - right) / (1 - wrong)))
        odds = np.log(toxic / clean) + cast @ (alike * np.log(hit / slip)) + label
        likely = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return likely


def fit_linear(cast: np.ndarray, likely: np.ndarray, ridge: float = 0.01, steps: int = 30) -> tuple[float, np.ndarray]:
    """Logistic regression on class probabilities, by Newton's method; ``ridge`` keeps the weights small."""
    x = np.hstack([np.ones((len(cast), 1)), cast])
    w = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge * 20)
    penalty[0] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - likely) + penalty * w
        bend = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(bend, slope)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return float(w[0]), w[1:]


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000, max_voters: int = 600, evidence: float = 15.0,
                 id_column: str = "doc_id", text_column: str = "text") -> Model:
    """Learn a model from ``labels`` (``doc_id, toxic``).

    Uses at most ``max_rows`` labelled documents, those with the smallest hash of the id. Words and stems
    that stand in toxic ones far more often than in others become voters: at most ``max_voters``, with a
    likelihood ratio of ``evidence`` or more. Missing ids and labels are left out, and a document labelled
    twice is toxic if one label says so. Without toxic rows the model is a short list of insults.
    """
    marked = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    marked = F.broadcast(marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))  # bounded by max_rows
    rows = docs.select(column(id_column).alias("doc_id"), F.coalesce(column(text_column), F.lit("")).alias("text"))
    rows = materialize(rows.join(marked, "doc_id").select("toxic", "text"), "toxicity-sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter(), Counter()
        for batch in batches:
            for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text").to_pylist()):
                counts[toxic > 0].update(entries(text))
        names = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *[pa.array([c[x] for x in names], pa.int64()) for c in counts]],
                                         ["entry", "clean", "toxic"])

    totals = {r["toxic"]: float(r["n"]) for r in rows.groupBy((F.col("toxic") > 0).alias("toxic")).agg(F.count("*").alias("n")).collect()}
    if not totals.get(True) or not totals.get(False):
        return Model()
    counted = map_texts(rows, count, "entry string, clean long, toxic long").groupBy("entry").agg(F.sum("toxic").alias("a"), F.sum("clean").alias("b"))
    expected = (F.col("a") + F.col("b")) * totals[True] / sum(totals.values())
    part = lambda seen, due: F.when(seen > 0, seen * F.log(seen / due)).otherwise(0.0)
    ratio = 2 * (part(F.col("a"), expected) + part(F.col("b"), F.col("a") + F.col("b") - expected))
    telling = counted.where((F.col("a") > 2) & (F.col("a") > 2 * expected)).withColumn("ratio", ratio).where(F.col("ratio") >= evidence)
    mined = {r["entry"] for r in telling.orderBy(F.desc("ratio"), "entry").limit(max_voters).collect()}
    voters = sorted(mined | WITHOUT_LABELS)
    stems, words = Model(weights=dict.fromkeys(voters, 0.0)).lexicon()

    def vote(table: pa.StructArray) -> list:
        number = {v: i for i, v in enumerate(voters)}
        return [pa.array([[number[v] for v in votes(text, stems, words)] for text in table.field("text").to_pylist()], pa.list_(pa.int32()))]

    ballots = append_columns(rows, vote, cast="array<int>").select("toxic", "cast").toPandas()  # max_rows short lists
    cast = np.zeros((len(ballots), len(voters)))
    for i, found in enumerate(ballots["cast"]):
        cast[i, list(found)] = 1
    bias, weights = fit_linear(cast, label_model(cast, ballots["toxic"].to_numpy() > 0))
    return Model(bias, {v: float(w) for v, w in zip(voters, weights)})


def score_toxicity(docs: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """``docs`` with ``score``, 0 to 1, from each whole text alone. NULL and empty texts get the score of a text without votes."""
    stems, words = model.lexicon()

    def score(rows: pa.StructArray) -> list:
        return [pa.array([model.score(votes(text or "", stems, words)) for text in rows.field(text_column).to_pylist()], pa.float64())]

    return append_columns(docs, score, score="double")
