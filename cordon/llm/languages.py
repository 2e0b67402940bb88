"""Language identification in two steps: the language family, then the language within it.

Both steps are linear support vector machines, one for each pair of families and of related
languages, over the shares of hashed three-byte sequences in the whole text. They are fitted
on the driver on about ``SAMPLE`` documents of each language; prediction scans every text once
and shuffles nothing.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cordon.llm.words import text_bytes, text_slices

SAMPLE = 600
FEATURES = 2048
UNKNOWN = "und"
# Families of common ISO 639-1 codes; any other language is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
}
_LETTER = regex.compile(r"\p{L}")
_BYTES = np.array([b + 32 if 65 <= b < 91 else 32 if b < 128 and not chr(b).isalpha() else b for b in range(256)], np.uint32)


def profiles(texts: pa.Array) -> np.ndarray:
    """Square roots of the shares of hashed three-byte sequences, a row of unit length for each text of a slice."""
    raw, rows = text_bytes(texts)
    n = len(texts)
    letters = _BYTES[raw]
    code = ((letters[:-2] << 16) ^ (letters[1:-1] << 8) ^ letters[2:]) * np.uint32(2654435761) >> np.uint32(21)
    row = np.repeat(np.arange(n), np.diff(rows))[: len(code)]
    inside = np.arange(len(code)) + 2 < rows[row + 1]
    counts = np.bincount((row * FEATURES + code)[inside], minlength=n * FEATURES).reshape(n, FEATURES)
    return np.sqrt(counts / np.maximum(1, counts.sum(axis=1, keepdims=True))).astype(np.float32)


def separate(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Weights and bias of the linear support vector machine with squared hinge loss; y is 1 or -1."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)]).astype(np.float64)
    products, active, weights = x @ x.T, np.ones(len(x), bool), np.zeros(x.shape[1])
    for _ in range(20):
        own = products[np.ix_(active, active)] + penalty * np.eye(int(active.sum()))
        weights = x[active].T @ np.linalg.solve(own, y[active])
        violated = y * (x @ weights) < 1
        if (violated == active).all():
            break
        active = violated
    return weights


class PairwiseModel:
    """One-versus-one classifier; a label's score is its mean chance against each other label."""

    def __init__(self, x: np.ndarray, labels: np.ndarray):
        self.labels = np.unique(labels)
        self.pairs = list(combinations(range(len(self.labels)), 2))
        of = np.searchsorted(self.labels, labels)
        self.weights = np.zeros((FEATURES + 1, len(self.pairs)))
        for k, (a, b) in enumerate(self.pairs):
            both = (of == a) | (of == b)
            self.weights[:, k] = separate(x[both], np.where(of[both] == a, 1.0, -1.0))

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        chances = np.zeros((len(x), len(self.labels)))
        against = 1 / (1 + np.exp(-4 * (x @ self.weights[:-1] + self.weights[-1])))
        for k, (a, b) in enumerate(self.pairs):
            chances[:, a] += against[:, k]
            chances[:, b] += 1 - against[:, k]
        chances = chances / (len(self.labels) - 1) if self.pairs else chances + 1
        best = chances.argmax(axis=1)
        return self.labels[best], chances[np.arange(len(x)), best]


def have_letters(texts: pa.Array) -> np.ndarray:
    return np.array([bool(_LETTER.search(t)) for t in texts.to_pylist()], bool)


class LanguageModel:
    """Family first, then the languages of that family against each other."""

    def __init__(self, x: np.ndarray, languages: np.ndarray):
        family_of = {code: family for family, codes in FAMILIES.items() for code in codes}
        families = np.array([family_of.get(code, code) for code in languages], object).astype(str)
        self.families = PairwiseModel(x, families) if len(x) else None
        self.within = {f: PairwiseModel(x[families == f], languages[families == f]) for f in np.unique(families)}

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Language and score (0 to 1) of each text of a slice; UNKNOWN and 0 without any letter."""
        found, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        known = have_letters(texts)
        if self.families is None or not known.any():
            return found, score
        x = profiles(texts)[known]
        families, chance = self.families.predict(x)
        languages = np.full(len(x), UNKNOWN, object)
        for family in np.unique(families):
            mine = families == family
            languages[mine], within = self.within[family].predict(x[mine])
            chance[mine] *= within
        found[known], score[known] = languages, chance
        return found, score


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang", sample: int = SAMPLE) -> LanguageModel:
    """Fit the model on about ``sample`` documents of each labelled language; rows without label or letter are left out."""
    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}

    def describe(batches):
        for batch in batches:
            for first, texts in text_slices(batch.column("text")):
                rows = pa.array([p.tobytes() for p in profiles(texts)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("lang").slice(first, len(texts)), rows], ["lang", "profile"])

    chosen = labelled.sampleBy("lang", {k: min(1.0, sample / n) for k, n in counts.items()}, seed=7)
    rows = chosen.mapInArrow(describe, "lang string, profile binary").toPandas()
    x = np.frombuffer(b"".join(rows["profile"]), np.float32).reshape(-1, FEATURES)
    return LanguageModel(x, rows["lang"].to_numpy().astype(str))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of each document with lang_pred and score; NULL and texts without a letter give ``und`` and 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.select(*keep, F.col(text).alias("_text"))
    schema = T.StructType([*docs.schema.fields[:-1], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def predict(batches):
        for batch in batches:
            for first, texts in text_slices(batch.column("_text")):
                languages, score = shared.value.predict(texts)
                kept = batch.slice(first, len(texts)).columns[:-1]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(languages, pa.string()), pa.array(score)], schema.names)

    return docs.mapInArrow(predict, schema)


def keep_identified(docs: DataFrame, model: LanguageModel, text: str = "text", lang: str = "lang") -> DataFrame:
    """The documents whose language the model can tell, with all their columns; a NULL ``lang`` becomes the language found.

    NULL texts and those without a letter go; repeated rows stay; texts are read whole. A model that was
    fitted on no labelled text can tell no language; all documents with a letter stay then, as they are.
    """
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text)
    label = docs.columns.index(lang) if lang in docs.columns else None

    def keep(batches):
        for batch in batches:
            found = [np.zeros(0, object)]
            for _, texts in text_slices(batch.column(at)):
                if shared.value.families is None:
                    found.append(np.where(have_letters(texts), None, UNKNOWN))
                else:
                    found.append(shared.value.predict(texts)[0])
            languages = np.concatenate(found)
            if label is not None:
                kind = batch.schema.field(label)
                filled = pc.coalesce(batch.column(label), pa.array(languages, pa.string()).cast(kind.type))
                batch = batch.set_column(label, kind, filled)
            yield batch.filter(pa.array(languages != UNKNOWN))

    return docs.mapInArrow(keep, docs.schema)
