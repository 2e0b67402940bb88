"""Secret scan: fixed formats, then credentials that match a grammar learned from those found.

Every assignment, access key and long hexadecimal string that its format proves is a labelled
credential. From a bounded sample of each kind a prefix tree is built, and states whose
outgoing frequencies are statistically alike are merged into a probabilistic automaton. Every
other token as long as a credential is then scored by its likelihood under each automaton, and kept
if it does as well as the labelled ones and is much likelier to come from the automaton than to be an
ordinary word or number. How likely words are is learned from all texts: from three characters in a row, over
their distinct words, so that copies of a text don't make a credential in it an ordinary word.
"""

from __future__ import annotations

import math
import re
import string

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cordon.llm.spans import Covered, Span, digest, in_order, written
from cordon.sources.storage import cut_lineage

KINDS = ("assign", "access", "hex")
SAMPLE = 400
_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(
    r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
SHORTEST = 8
MARGIN = math.log(1e9)  # how much likelier as a credential a token must be, so that few of very many pass by chance
# Character classes of the automata, and the characters in each.
_CLASSES = {"0": string.digits, "a": "abcdef", "g": string.ascii_lowercase[6:], "A": "ABCDEF", "G": string.ascii_uppercase[6:]}
_CLASS_OF = str.maketrans({c: k for k, chars in _CLASSES.items() for c in chars})
_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{8,}")
_SYMBOLS = string.ascii_letters + string.digits + "+/_=-"
_CODE = np.zeros(128, np.int64)  # 0 for what can't stand in a token
_CODE[[ord(c) for c in _SYMBOLS]] = np.arange(1, len(_SYMBOLS) + 1)
_KINDS_OF_SYMBOL = len(_SYMBOLS) + 1
_WITHIN_CLASS = np.log([1, *(next((len(chars) for chars in _CLASSES.values() if c in chars), 1) for c in _SYMBOLS)])
# A number's characters: mostly digits, some marks.
_IN_NUMBER = np.log([1, *(0.09 if c in string.digits else 0.02 for c in _SYMBOLS)])


def fixed_formats(text: str) -> list[tuple[int, str, int, str]]:
    """(start, kind, end, credential) whose format proves them, leftmost and not overlapping within a kind."""
    found = []
    low = text.lower()
    if any(w in low for w in _WORDS):
        found += [(m.start(), "assign", m.end(), m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), "access", m.end(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), "hex", m.end(), m[0]) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


def _symbols(text: str) -> np.ndarray:
    return _CODE[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 127)]


def _triples(symbols: np.ndarray) -> np.ndarray:
    """Each symbol with the two before it, as one number; what stands before the token doesn't count."""
    one = np.concatenate([[0], symbols])[: len(symbols)]
    two = np.where(one > 0, np.concatenate([[0, 0], symbols])[: len(symbols)], 0)
    return (two * _KINDS_OF_SYMBOL + one) * _KINDS_OF_SYMBOL + symbols


class OrdinaryTokens:
    """How likely a token is as a word of the texts or as a number, from counts of three characters in a row.

    Rare contexts lean on shorter ones: ``trust`` is the count at which both weigh the same. Characters that
    follow each other in one word only say nothing about others and are left out.
    """

    def __init__(self, counts: np.ndarray, trust: float = 50):
        three = counts.reshape((_KINDS_OF_SYMBOL,) * 3).astype(float)
        two, one = np.maximum(three.sum(0) - 1, 0), three.sum((0, 1))
        three = np.maximum(three - 1, 0)
        share = (one + 1) / (one.sum() + len(one))
        share = (two + trust * share) / (two.sum(1, keepdims=True) + trust)
        share = (three + trust * share) / (three.sum(2, keepdims=True) + trust)
        self.log = np.log(share).ravel()

    def unusual(self, text: str) -> list[tuple[int, int, float]]:
        """Start, end and log-likelihood of the tokens that some automaton could be ``MARGIN`` likelier to make."""
        symbols = _symbols(text)
        edges = np.flatnonzero(np.diff(symbols > 0, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        long = ends - starts >= SHORTEST
        starts, ends = starts[long], ends[long]
        if not len(starts):
            return []

        def total(values: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0.0], np.cumsum(values)])
            return sums[ends] - sums[starts]

        word, number = total(self.log[_triples(symbols)]), total(_IN_NUMBER[symbols])
        letters = total((symbols > 0) & (symbols <= len(string.ascii_letters)))
        usual = np.where(letters == 0, np.maximum(word, number), word)
        chosen = -total(_WITHIN_CLASS[symbols]) - usual >= MARGIN
        return list(zip(starts[chosen].tolist(), ends[chosen].tolist(), usual[chosen].tolist(), strict=True))


class FormatGrammar:
    """A probabilistic automaton over character classes, inferred from example strings.

    Two states are merged if, from both on, the shares of strings that end or go on with each
    class differ no more than chance allows (Hoeffding's bound at level ``alpha``).
    """

    def __init__(self, examples: list[str], ordinary: OrdinaryTokens, alpha: float = 0.05):
        self.ordinary = ordinary
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        self.arrivals, self.ends, self.edges = [0], [0], [{}]
        for example in examples:
            state = 0
            self.arrivals[0] += 1
            for symbol in example.translate(_CLASS_OF):
                edge = self.edges[state].get(symbol)
                if edge is None:
                    edge = self.edges[state][symbol] = [len(self.arrivals), 0]
                    self.arrivals.append(0)
                    self.ends.append(0)
                    self.edges.append({})
                edge[1] += 1
                state = edge[0]
                self.arrivals[state] += 1
            self.ends[state] += 1
        self._merge_states()
        scores = sorted(filter(None, map(self.score, examples)))
        self.least = scores[len(scores) // 50] if scores else math.inf

    def _merge_states(self) -> None:
        kept, waiting = [0], [(0, s) for s in sorted(self.edges[0])]
        while waiting:
            parent, symbol = waiting.pop(0)
            state = self.edges[parent][symbol][0]
            if state in kept:
                continue
            twin = next((k for k in kept if self._alike(k, state)), None)
            if twin is None:
                kept.append(state)
                waiting += [(state, s) for s in sorted(self.edges[state])]
            else:
                self.edges[parent][symbol][0] = twin
                self._fold(twin, state)
                waiting += [(k, s) for k in kept for s in sorted(self.edges[k]) if self.edges[k][s][0] not in kept and (k, s) not in waiting]

    def _alike(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.arrivals[a], self.arrivals[b]
            allowed = self.bound * (n**-0.5 + m**-0.5)
            if abs(self.ends[a] / n - self.ends[b] / m) > allowed:
                return False
            for symbol in self.edges[a].keys() | self.edges[b].keys():
                x, y = self.edges[a].get(symbol), self.edges[b].get(symbol)
                if abs((x[1] if x else 0) / n - (y[1] if y else 0) / m) > allowed:
                    return False
                if x and y:
                    pairs.append((x[0], y[0]))
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add the counts of a state's subtree to another state's; the subtree has no cycle."""
        pairs = [(into, state)]
        while pairs:
            a, b = pairs.pop()
            self.arrivals[a] += self.arrivals[b]
            self.ends[a] += self.ends[b]
            for symbol, (child, n) in self.edges[b].items():
                if symbol in self.edges[a]:
                    self.edges[a][symbol][1] += n
                    pairs.append((self.edges[a][symbol][0], child))
                else:
                    self.edges[a][symbol] = [child, n]

    def score(self, text: str) -> float | None:
        """Mean log-likelihood of a character; None if the automaton can't produce the text."""
        state, total = 0, 0.0
        for symbol in text.translate(_CLASS_OF):
            edge = self.edges[state].get(symbol)
            if edge is None:
                return None
            total += math.log(edge[1] / self.arrivals[state])
            state = edge[0]
        return (total + math.log(self.ends[state] / self.arrivals[state])) / (len(text) + 1) if self.ends[state] else None

    def accepts(self, text: str, usual: float) -> bool:
        """Whether a token whose log-likelihood is ``usual`` otherwise is taken for a credential of this format."""
        score = self.score(text)
        if score is None or score < self.least:
            return False
        return score * (len(text) + 1) - _WITHIN_CLASS[_symbols(text)].sum() - usual >= MARGIN


def learn_formats(docs: DataFrame, text: str = "text", sample: int = SAMPLE) -> dict[str, FormatGrammar]:
    """A grammar for each kind of credential found, from about ``sample`` distinct examples of it.

    Ordinary words are learned from all texts, without the credentials in them. Without any
    credential there is no grammar.
    """

    def label(batches):
        """Credentials with their kind, and every other token without one."""
        for batch in batches:
            found, others = set(), set()
            for t in filter(None, batch.column(0).to_pylist()):
                proven = fixed_formats(t)
                found.update((kind, value) for _, kind, _, value in proven)
                if proven:
                    covered = Covered([s[:3] for s in proven])
                    others.update(m[0] for m in _TOKEN.finditer(t) if not covered.touches(*m.span()))
                else:
                    others.update(_TOKEN.findall(t))
            kinds = [kind for kind, _ in found] + [None] * len(others)
            yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.string()), pa.array([*(v for _, v in found), *others], pa.string())], ["kind", "value"])

    def count(batches):
        counts = np.zeros(_KINDS_OF_SYMBOL**3, np.int64)
        for batch in batches:
            for first in range(0, len(batch), 1000):
                tokens = batch.column(0).slice(first, 1000).to_pylist()
                counts += np.bincount(_triples(_symbols(" ".join([*tokens, ""]))), minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["triple", "n"])

    found = cut_lineage(docs.select(F.col(text)).mapInArrow(label, "kind string, value string").distinct())
    labelled, counts = found.filter("kind IS NOT NULL"), np.zeros(_KINDS_OF_SYMBOL**3, np.int64)
    words = found.filter("kind IS NULL").select("value").mapInArrow(count, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n"))
    for r in words.toLocalIterator():  # at most as many as there are triples of symbols
        counts[r["triple"]] = r["n"]
    # Examples are drawn by their hashes, each task on its own.
    total = {r["kind"]: r["count"] for r in labelled.groupBy("kind").count().collect()}
    place = F.pmod(F.xxhash64("value"), F.lit(1 << 30)) / (1 << 30)
    drawn = F.lit(False)
    for kind, n in total.items():
        drawn = drawn | ((F.col("kind") == kind) & (place < sample / n))
    examples: dict[str, list[str]] = {}
    for r in labelled.filter(drawn).orderBy("value").select("kind", "value").collect():
        examples.setdefault(r["kind"], []).append(r["value"])
    ordinary = OrdinaryTokens(counts)
    return {kind: FormatGrammar(examples[kind], ordinary) for kind in KINDS if kind in examples}


def find_in(text: str, grammars: dict[str, FormatGrammar]) -> tuple[list[Span], list[Span]]:
    """The spans that a fixed format proves, and those that only a grammar accepts."""
    proven = [s[:3] for s in fixed_formats(text)]
    covered, learned = Covered(proven), []
    ordinary = next((g.ordinary for g in grammars.values()), None)
    for start, end, usual in ordinary.unusual(text) if ordinary else ():
        if not covered.touches(start, end):
            kind = next((k for k, g in grammars.items() if g.accepts(text[start:end], usual)), None)
            if kind:
                learned.append((start, kind, end))
    return proven, learned


def _shared(docs: DataFrame, grammars: dict[str, FormatGrammar]) -> Broadcast:
    return docs.sparkSession.sparkContext.broadcast(grammars)


def find_secrets(docs: DataFrame, grammars: dict[str, FormatGrammar], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: doc_id, counts and a digest of the proven spans, and all spans as text.

    Positions are code points, the end exclusive. NULL texts read as empty; texts are read whole, in
    time proportional to their length; repeated rows are kept; other columns are not read.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    shared, counts = _shared(docs, grammars), ["n_" + k for k in KINDS]
    schema = T.StructType(
        [docs.schema["doc_id"], *(T.StructField(n, T.LongType()) for n in counts), T.StructField("base_sha256", T.StringType()), T.StructField("spans", T.StringType())]
    )

    def scan(batches):
        for batch in batches:
            columns = [[] for _ in range(len(KINDS) + 2)]
            for t in batch.column("text").to_pylist():
                proven, learned = find_in(t or "", shared.value)
                values = [*(sum(k == kind for _, k, _ in proven) for kind in KINDS), digest(proven), written(in_order(proven + learned, KINDS))]
                for column, value in zip(columns, values, strict=True):
                    column.append(value)
            kinds = [pa.int64()] * len(KINDS) + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns, kinds)], schema.names)

    return docs.mapInArrow(scan, schema)


def redact_secrets(docs: DataFrame, grammars: dict[str, FormatGrammar], text: str = "text", mark: str = "[secret]") -> DataFrame:
    """The documents with each secret replaced by ``mark``; other columns and NULL texts stay as they are."""
    shared, at = _shared(docs, grammars), docs.columns.index(text)

    def clean(value: str | None) -> str | None:
        if not value:
            return value
        out, done = [], 0
        for start, _, end in sorted(sum(find_in(value, shared.value), [])):
            if start >= done:
                out += [value[done:start], mark]
            done = max(done, end)
        return "".join([*out, value[done:]])

    def redact(batches):
        for batch in batches:
            texts = pa.array(map(clean, batch.column(at).to_pylist()), batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), texts)

    return docs.mapInArrow(redact, docs.schema)
