"""Toxicity scores from a weighted finite-state grammar over clauses.

A lexical transducer reads the letters of a word and gives its class: an insult
or a threat, with a weight, in any of its inflected forms. A second one reads a
clause from its end and marks insults and threats that a target ("you", "they")
follows. Three more read it from its start and change the weight of what comes
after a target (more), a negation or reported speech such as "he said" (less).
These three are composed into one machine, and a single word counts by the clause
it stands in. Insults, and how much a word weighs, are learned from labelled texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from geostream.llm.frames import id_bucket, keep_rate
from geostream.session import run_folder
from geostream.sources.tables import read_table

INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER = "insult", "threat", "target", "negation", "report", "other"
AIMED = {INSULT: "aimed insult", THREAT: "aimed threat"}  # with a target after them
CLASSES = (INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER, *AIMED.values())

#: Function words of the grammar in English, German, French and Spanish.
GRAMMAR_WORDS = {
    TARGET: "you your yourself they them he she him her du dich dir dein ihr euch sie tu te toi vous ils elles tú ti vosotros usted ellos ellas",
    NEGATION: "not no never don't isn't aren't nicht kein keine nie ne pas jamais nunca jamás",
    REPORT: "said says called wrote reported quoted sagte nannte schrieb dit écrit appelé dijo llamó escribió",
}
#: Threatening verbs of the same languages: stems, and the endings that each may have ("-" is none).
THREAT_FORMS = (
    ("kill hurt destroy beat shoot shot stab stabb", "- s ed ing er ers en"),
    ("töt schlag schläg", "- e st t en et te ten end"),
    ("tu frapp", "er e es é ée és ent ez ons erai era"),
    ("mat golpe", "ar o as a an é ó aré ará aron ando ado"),
)
#: A threat weighs so much at least, or more if labelled texts say so; without a target it hardly counts.
THREAT_WEIGHT = 1.0
#: A target counts for so many words after it and before it.
TARGET_REACH = 6
STEM_LENGTHS = (4, 5, 6)
#: About so many labelled texts of each class are read to learn the lexicon and the scale.
TEXTS_PER_LABEL = 10_000
_TOKENS = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;:\n]+")


class Transducer(NamedTuple):
    """``arcs[state][word class]`` is the next state and the factor on that word's weight. State 0 starts a clause."""

    arcs: tuple[Mapping[str, tuple[int, float]], ...]


def within(trigger: str, reach: int, inside: Mapping[str, float], outside: Mapping[str, float] | None = None) -> Transducer:
    """Factors for the ``reach`` words after a trigger word (``inside``) and for all others (``outside``)."""
    arcs = []
    for state in range(reach + 1):
        factors = inside if state else outside or {}
        arcs.append({c: (reach if c == trigger else max(0, state - 1), factors.get(c, 1.0)) for c in CLASSES})
    return Transducer(tuple(arcs))


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One machine that does the work of both: states are reachable pairs, factors multiply."""
    numbers, arcs, todo = {(0, 0): 0}, [], [(0, 0)]
    for a, b in todo:  # grows while it runs
        row = {}
        for c in CLASSES:
            (to_a, x), (to_b, y) = first.arcs[a][c], second.arcs[b][c]
            if (to_a, to_b) not in numbers:
                numbers[to_a, to_b] = len(numbers)
                todo.append((to_a, to_b))
            row[c] = (numbers[to_a, to_b], x * y)
        arcs.append(row)
    return Transducer(tuple(arcs))


def clause_parts() -> tuple[Transducer, Transducer, Transducer]:
    """Target, negation and reported speech, each as a machine of its own."""
    def both(insult: float, threat: float) -> dict[str, float]:
        return {INSULT: insult, THREAT: threat, AIMED[INSULT]: insult, AIMED[THREAT]: threat}

    aimed = {AIMED[INSULT]: 1.5, AIMED[THREAT]: 2.0}
    target = within(TARGET, TARGET_REACH, both(1.5, 2.0), {THREAT: 0.2, **aimed})
    return target, within(NEGATION, 3, both(0.4, 0.2)), within(REPORT, 12, both(0.5, 0.5))


def clause_grammar() -> Transducer:
    """Target, negation and reported speech in one machine."""
    target, negation, report = clause_parts()
    return compose(compose(target, negation), report)


def aim(kinds: list[str]) -> list[str]:
    """The word classes of a clause, read from its end: insults and threats with a target after them are marked."""
    out, left = kinds.copy(), 0
    for i in range(len(kinds) - 1, -1, -1):
        if kinds[i] == TARGET:
            left = TARGET_REACH
        elif left:
            out[i], left = AIMED.get(kinds[i], kinds[i]), left - 1
    return out


class WordTransducer:
    """Reads a word letter by letter; the state it ends in gives class and weight.

    A word written ``stem*`` stands for all words that begin with the stem. A
    whole word comes before a stem, a long stem before a short one.
    """

    def __init__(self) -> None:
        self.arcs: list[dict[str, int]] = [{}]
        self.whole: dict[int, tuple[str, float]] = {}
        self.stems: dict[int, tuple[str, float]] = {}

    def add(self, word: str, kind: str, weight: float) -> None:
        state = 0
        for letter in word.rstrip("*"):
            if letter not in self.arcs[state]:
                self.arcs[state][letter] = len(self.arcs)
                self.arcs.append({})
            state = self.arcs[state][letter]
        (self.stems if word.endswith("*") else self.whole)[state] = kind, weight

    def read(self, word: str) -> tuple[str, float]:
        state, found = 0, (OTHER, 0.0)
        for letter in word:
            state = self.arcs[state].get(letter)
            if state is None:
                return found
            found = self.stems.get(state, found)
        return self.whole.get(state, found)


class Lexicon(dict):
    """Class and weight of each word, or no class for the end of a clause."""

    def __init__(self, weights: Mapping[str, float]) -> None:
        super().__init__()
        self.weights, self.words, learned = weights, WordTransducer(), WordTransducer()
        for w, x in weights.items():
            learned.add(w, INSULT, x)
            self.words.add(w, INSULT, x)
        for stems, endings in THREAT_FORMS:
            for form in (stem + end.strip("-") for stem in stems.split() for end in endings.split()):
                self.words.add(form, THREAT, max(THREAT_WEIGHT, learned.read(form)[1]))
        for kind, words in GRAMMAR_WORDS.items():
            for w in words.split():
                self.words.add(w, kind, 0.0)

    def __missing__(self, word: str) -> tuple[str | None, float]:
        if len(self) > 500_000:  # only a memory of earlier answers
            self.clear()
        self[word] = found = (None, 0.0) if word[0] in ".!?;:\n" else self.words.read(word)
        return found


def clause_scores(text: str, lexicon: Lexicon, grammar: Transducer) -> list[float]:
    """The weight of every clause of ``text`` that has any."""
    words = list(map(lexicon.__getitem__, _TOKENS.findall(text.lower())))
    if not any(w for _, w in set(words)):
        return []
    scores, clause = [], []
    for word in [*words, (None, 0.0)]:
        if word[0] is not None:
            clause.append(word)
            continue
        if any(w for _, w in clause):
            state, total = 0, 0.0
            for kind, (_, weight) in zip(aim([k for k, _ in clause]), clause):
                state, factor = grammar.arcs[state][kind]
                total += weight * factor
            scores.append(total)
        clause = []
    return scores


def features(scores: list[float]) -> tuple[float, float]:
    """What a text's score is made from: its worst clause, and all of its clauses on a log scale."""
    return (max(scores), float(np.log1p(sum(scores)))) if scores else (0.0, 0.0)


@F.arrow_udf(LongType())
def _copy_key(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The smallest hash of a text's three-word sequences. Near copies of a text mostly share it."""
    for part in parts:
        words = [t.encode().split() for t in part.to_pylist()]
        yield pa.array([min((crc32(b" ".join(w[i : i + 3])) for i in range(max(1, len(w) - 2))), default=0) for w in words], pa.int64())


class ToxicityModel(NamedTuple):
    weights: dict[str, float]
    scale: tuple[float, float, float]  # intercept, worst clause, all clauses


def learn_lexicon(chosen: DataFrame, least: float = 1.0) -> dict[str, float]:
    """Words and stems that mark toxic texts, weighted by how surely they do.

    The weight is the lower end of a confidence interval (two standard errors)
    of the log odds; words below ``least`` are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (Counter(), Counter())
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = set(_TOKENS.findall(text.lower()))
                found[toxic].update(words | {w[:n] + "*" for w in words for n in STEM_LENGTHS if len(w) >= n} | {""})
            words = list(found[0].keys() | found[1].keys())
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), *(pa.array([c[w] for w in words], pa.int64()) for c in found)], ["word", "clean", "toxic"])

    counts = chosen.select("text", "toxic").mapInArrow(count, "word string, clean bigint, toxic bigint").groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    texts = counts.where("word = ''").select(F.col("clean").alias("all_clean"), F.col("toxic").alias("all_toxic"))
    odds = F.log((F.col("toxic") + 0.5) / (F.col("all_toxic") + 1)) - F.log((F.col("clean") + 0.5) / (F.col("all_clean") + 1))
    doubt = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    marked = counts.where("toxic > 2 AND word != ''").join(F.broadcast(texts)).select("word", (odds - 2 * doubt).alias("w")).where(F.col("w") >= least)
    return {r["word"]: r["w"] for r in marked.collect()}


def fit_scale(rows: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression of the label on the features, by Newton steps with a small ridge."""
    x, b = np.column_stack([np.ones(len(rows)), rows]), np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        b += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), x.T @ (toxic - p) - 0.1 * b)
    return tuple(map(float, b))


def learn_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic", texts_per_label: int = TEXTS_PER_LABEL) -> ToxicityModel:
    """Learn the lexicon and the scale from the texts of ``docs`` that ``labels`` marks as toxic (1) or not (0).

    About ``texts_per_label`` labels of each kind are used, chosen by a hash of
    ``key``; of near copies one counts. Rows without text or label are ignored.
    Without toxic texts only the grammar's own threat words count.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "toxicity")
    marks = labels.select(F.col(key).alias("key"), F.col(toxic).cast("int").alias("toxic")).where("key IS NOT NULL AND toxic IN (0, 1)")
    totals = {r["toxic"]: r["n"] for r in marks.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    rate = F.when(F.col("toxic") == 1, min(1.0, texts_per_label / totals.get(1, 1))).otherwise(min(1.0, texts_per_label / totals.get(0, 1)))
    marks = F.broadcast(marks.where(keep_rate(F.col("key"), rate, 17)))  # about 2 * texts_per_label rows, whatever the corpus
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text IS NOT NULL").join(marks, "key")
    texts.select("text", "toxic", _copy_key("text").alias("copy")).write.parquet(f"{folder}/texts")
    # A text copied a thousand times is one piece of evidence for its words, not a thousand.
    chosen = spark.read.parquet(f"{folder}/texts").dropDuplicates(["copy", "toxic"])
    weights = learn_lexicon(chosen)
    found = chosen.select("toxic", _clause_features(F.col("text"), weights).alias("f")).select("toxic", "f.*").toPandas()
    if not found["toxic"].nunique() == 2:
        return ToxicityModel(weights, (-3.0, 1.0, 0.0))
    return ToxicityModel(weights, fit_scale(found[["worst", "all"]].to_numpy(), found["toxic"].to_numpy()))


def _clause_features(text: Column, weights: dict[str, float]) -> Column:
    @F.arrow_udf("struct<worst:double,all:double>")
    def read(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon, grammar = Lexicon(weights), clause_grammar()
        for part in parts:
            found = [features(clause_scores(t or "", lexicon, grammar)) for t in part.to_pylist()]
            yield pa.StructArray.from_arrays([pa.array([f[k] for f in found], pa.float64()) for k in (0, 1)], ["worst", "all"])

    return read(text)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The score of each whole text, from 0 to 1. Null and empty texts score as texts without any insult."""
    f, (base, worst, every) = _clause_features(text, model.weights), model.scale
    return 1 / (1 + F.exp(-(F.lit(base) + worst * f["worst"] + every * f["all"])))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity score; labels are learned from four fifths of the documents, the rest is held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", (id_bucket("doc_id", 5) == 0).alias("held_out"))
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = learn_toxicity(docs.where(~F.col("held_out")), labels.where(id_bucket("doc_id", 5) != 0))
    scored = docs.select("doc_id", "held_out", toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
