"""Phrases whose words keep company more often than their parts do, counted exactly over a whole corpus.

Each pass over the texts counts phrases of one word more than the pass before, and only those that it
leaves possible: a phrase is no more frequent than the phrases in it. What is left possible travels to
the tasks as a bitmap of bounded size, in which a rare phrase may pass for a frequent one but never the
reverse. A last pass counts the possible phrases of all lengths exactly. A task sends its counts on in
blocks of phrases that are counted together, as a block takes about half the room of its rows.

The frequent phrases are then kept twice, in the order of their first words and in the order of
their last words. In the first order a phrase lies beside its beginnings and the phrases that go on
from it; in the second beside its endings and the phrases that lead up to it. Each order is read once as a
sorted stream, and the two are merged row by row, so no table of counts is ever looked up.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cordon.llm.words import mix, ranges, text_bytes, text_slices, word_hashes
from cordon.sources.storage import cut_lineage

MIN_COUNT = 30
MAX_WORDS = 4
COVERED_PERCENT = 80  # a phrase is dropped if a longer one makes up this share of it
TOP = 2000
SCALE = 2_000_000
NO_LANGUAGE = "und"
BITS_PER_KEY = 32
MAX_BITS = 1 << 29  # 64 MB, whatever the number of keys
_HELD = 1_000_000  # distinct keys that a task combines before it sends them on
_BREAK = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_SEPARATOR = _BREAK | np.isin(np.arange(256), list(b" \t"))
_SHORT = np.uint64(24)  # 40 bits of a key are enough to tell what is possible, and shuffle less
_PART_BITS = 11  # the first bits of a key say where it is counted
_LOW_BITS = 64 - int(_SHORT) - _PART_BITS
_STEP = np.uint64(0x9E3779B97F4A7C15)


class _Words:
    """The words of a slice of texts in order: a key for language and word, and which piece a word is in."""

    def __init__(self, texts: pa.Array, langs: list[str]):
        self.texts, self.langs = texts, langs
        self.raw = text_bytes(texts)[0]
        hashes, rows, self.starts, self.ends = word_hashes(texts, separators=_SEPARATOR)
        self.row = np.repeat(np.arange(len(texts)), np.diff(rows))
        self.piece = np.cumsum(_BREAK[self.raw])[self.starts] + self.row
        salt = {lang: zlib.crc32(lang.encode()) for lang in set(langs)}
        by_row = mix(np.array([salt[lang] for lang in langs], np.uint64) + np.uint64(1))
        self.keys = np.maximum(mix(hashes ^ by_row[self.row]), np.uint64(1))  # 0 stands for no word

    def text(self, chosen: np.ndarray) -> pa.Array:
        """These words in lower case."""
        lengths = self.ends[chosen] - self.starts[chosen]
        data = self.raw[ranges(self.starts[chosen], lengths)[1]]
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        return pa.StringArray.from_buffers(len(chosen), pa.py_buffer(offsets), pa.py_buffer(data))


def _phrases(words: _Words, possible: list[Possible]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Keys and first words of all phrases of 1, 2, ... words whose shorter phrases are all possible.

    ``possible`` holds the frequent phrases of each length counted so far; one length more is returned, if there is one.
    """
    keys, at, out = words.keys, np.arange(len(words.keys)), []
    for size in range(1, min(len(possible) + 1, MAX_WORDS) + 1):
        if size > 1:
            # Both phrases of one word less, the one that starts here and the next one, must be possible.
            going_on = np.zeros(len(words.keys) + 1, bool)
            going_on[at] = True
            last = np.minimum(at + size - 1, len(words.keys) - 1)
            on = going_on[at + 1] & (at + size <= len(words.keys)) & (words.piece[last] == words.piece[at])
            at, keys = at[on], mix(keys[on] * _STEP + words.keys[last[on]])
        if size <= len(possible):
            on = possible[size - 1].has(keys)
            at, keys = at[on], keys[on]
        out.append((keys, at))
    return out


class Possible:
    """A set of keys as a bitmap; other keys are in it with a chance of about one in ``BITS_PER_KEY``."""

    def __init__(self, keys: DataFrame):
        count = keys.count()
        self.size = min(MAX_BITS, 1 << max(15, (count * BITS_PER_KEY - 1).bit_length()))
        at = F.col("key").bitwiseAND(F.lit(self.size - 1)) + 1
        parts = keys.groupBy(F.bitmap_bucket_number(at).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
        bits = np.zeros(self.size // 8, np.uint8)
        for part in parts.toLocalIterator():  # at most MAX_BITS in all
            bits[(part["part"] - 1) * 4096 :][: 4096] = np.frombuffer(part["bits"], np.uint8)
        self.bits = keys.sparkSession.sparkContext.broadcast(bits)

    def has(self, keys: np.ndarray) -> np.ndarray:
        at = keys >> _SHORT & np.uint64(self.size - 1)
        return (self.bits.value[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _combined(table: pa.Table) -> pa.Table:
    """One row for each value of ``key``, its counts ``n`` added up."""
    key, n = table.column("key").to_numpy(), table.column("n").to_numpy()
    order = np.argsort(key, kind="stable")
    first = np.flatnonzero(np.diff(key[order], prepend=key[order][:1] - 1)) if len(key) else order
    sums = np.add.reduceat(n[order], first) if len(key) else n
    return table.take(pa.array(order[first])).set_column(table.schema.get_field_index("n"), "n", pa.array(sums))


def _blocks(table: pa.Table, part: np.ndarray) -> pa.Table:
    """One row for each value of ``part``, which ascends, with the columns of its rows as arrays."""
    first = np.flatnonzero(np.diff(part, prepend=part[:1] - 1)) if len(part) else part
    ends = pa.array(np.append(first, len(part)).astype(np.int32))
    arrays = {name: pa.ListArray.from_arrays(ends, pa.concat_arrays(table.column(name).chunks)) for name in table.column_names}
    return pa.table({"part": part[first]} | arrays)


def _count(docs: DataFrame, find: Callable[[_Words], dict[str, object]], block: Callable[[pa.Table], pa.Table],
           schema: str, min_count: int) -> DataFrame:
    """The rows of ``find``, equal ones added up, that count ``min_count`` or more; rows without a first word all stay.

    Rows with equal ``key`` are added up within a task, then sent on in the blocks that ``block`` makes of them.
    ``schema`` names the columns in a block; ``n`` is among them.
    """
    names = [field.split()[0] for field in schema.split(", ")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        rows = 0
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for first, texts in text_slices(batch.column("text"), 1 << 20, 1 << 14):
                held.append(_combined(pa.table(find(_Words(texts, langs[first : first + len(texts)])))))
                rows += len(held[-1])
                if rows > 2 * _HELD:
                    held = [_combined(pa.concat_tables(held))]
                    rows = len(held[0])
                    if rows > _HELD:
                        yield from block(held.pop()).to_batches(1 << 6)
                        rows = 0
        if rows:
            yield from block(_combined(pa.concat_tables(held))).to_batches(1 << 6)

    def add_up(blocks: pa.Table) -> pa.Table:
        rows = pa.table({name: pa.concat_arrays([c.flatten() for c in blocks.column(name).chunks]) for name in names})
        part = blocks.column("part")[0].as_py()
        rows = rows.group_by([name for name in names if name != "n"], use_threads=False).aggregate([("n", "sum")]).rename_columns(
            [*[name for name in names if name != "n"], "n"])
        kept = pc.greater_equal(rows.column("n"), min_count)
        if "w1" in names:
            kept = pc.or_(kept, pc.equal(rows.column("w1"), 0))
        rows = rows.filter(kept).select(names)
        return rows.add_column(0, "part", pa.array(np.full(len(rows), part)))

    arrays = ", ".join(f"{name} array<{kind}>" for name, kind in (field.split() for field in schema.split(", ")))
    return docs.mapInArrow(scan, f"part long, {arrays}").groupBy("part").applyInArrow(add_up, f"part long, {schema}")


def _signed(keys: np.ndarray) -> np.ndarray:
    return keys.view(np.int64)


def count_phrases(docs: DataFrame, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The frequent phrases, the frequent words, and the number of all words of each language.

    Phrases have ``words``, an array of 2 to 4 word keys, and ``n``; words have key, lang, word and n;
    languages have lang and total. ``docs`` has a text and a lang.
    """
    possible: list[Possible] = []

    def longest(found: _Words) -> dict[str, object]:
        keys, n = np.unique(_phrases(found, possible)[-1][0] >> _SHORT, return_counts=True)
        return {"key": _signed(keys), "n": n}

    def by_key(table: pa.Table) -> pa.Table:
        key = table.column("key").to_numpy()
        low = (key & ((1 << _LOW_BITS) - 1)).astype(np.int32)
        return _blocks(pa.table({"low": low, "n": table.column("n")}), key >> _LOW_BITS)

    for _ in range(MAX_WORDS):
        counted = _count(docs, longest, by_key, "low int, n long", min_count)
        possible.append(Possible(cut_lineage(counted.select((F.shiftleft("part", _LOW_BITS) + F.col("low")).alias("key")))))

    def every(found: _Words) -> dict[str, object]:
        """The possible phrases of each length; single words with their text, and a row without words for each language."""
        langs = pa.array(found.langs, pa.string()).dictionary_encode()
        lang_of = langs.indices.to_numpy()[found.row]
        total = np.bincount(lang_of, minlength=len(langs.dictionary))
        salts = np.array([zlib.crc32(lang.encode()) for lang in langs.dictionary.to_pylist()], np.uint64)
        keys, counts, runs = [mix(salts + np.uint64(2))], [total], [np.zeros((len(total), MAX_WORDS), np.uint64)]
        names, texts = [langs.dictionary], [pa.nulls(len(total), pa.string())]
        for size, (key, at) in enumerate(_phrases(found, possible), 1):
            key, first, n = np.unique(key, return_index=True, return_counts=True)
            run = np.zeros((len(key), MAX_WORDS), np.uint64)
            run[:, :size] = found.keys[at[first][:, None] + np.arange(size)]
            keys.append(key)
            counts.append(n)
            runs.append(run)
            names.append(langs.dictionary.take(pa.array(lang_of[at[first]])) if size == 1 else pa.nulls(len(key), pa.string()))
            texts.append(found.text(at[first]) if size == 1 else pa.nulls(len(key), pa.string()))
        run = np.concatenate(runs)
        return {
            "key": _signed(np.concatenate(keys)), "n": np.concatenate(counts), "lang": pa.concat_arrays(names), "word": pa.concat_arrays(texts),
        } | {f"w{k + 1}": _signed(np.ascontiguousarray(run[:, k])) for k in range(MAX_WORDS)}

    run = [f"w{k + 1}" for k in range(MAX_WORDS)]

    def by_first_words(table: pa.Table) -> pa.Table:
        """Phrases that begin with the same two words lie side by side, where these take hardly any room."""
        first, second = (table.column(w).to_numpy().view(np.uint64) for w in run[:2])
        pair = mix(first * _STEP + second)
        order = np.argsort(pair, kind="stable")
        part = (pair[order] >> np.uint64(64 - _PART_BITS)).astype(np.int64)
        return _blocks(table.drop_columns(["key"]).take(pa.array(order)), part)

    found = _count(docs, every, by_first_words, "n long, lang string, word string, " + ", ".join(f"{w} long" for w in run), min_count)
    found = cut_lineage(found.select(F.filter(F.array(*run), lambda w: w != 0).alias("words"), "lang", "word", "n"))
    size = F.size("words")
    words = found.filter(size == 1).select(F.get("words", F.lit(0)).alias("key"), "lang", "word", "n")
    return found.filter(size > 1).select("words", "n"), words, found.filter(size == 0).select("lang", F.col("n").alias("total"))


def _beside(phrases: DataFrame, words: DataFrame, key: Column, name: str) -> DataFrame:
    """One sorted stream: for each phrase the counts of its beginnings in ``key`` order and of what goes on from it.

    ``<name>`` holds the counts of the first one, two and three words of ``key``, ``<name>_longer`` the count
    of the most frequent phrase with one word more.
    """
    parts = [F.get(key, F.lit(k)) for k in range(MAX_WORDS)]
    rows = phrases.select("words", "n", *[part.alias(f"k{k}") for k, part in enumerate(parts)])
    size = F.size("words")
    shorter, longer = [], F.lit(None).cast("long")
    for length in range(2, MAX_WORDS):
        same = Window.partitionBy(*[f"k{k}" for k in range(length)])
        shorter.append(F.max(F.when(size == length, F.col("n"))).over(same))
        longer = F.when(size == length, F.max(F.when(size == length + 1, F.col("n"))).over(same)).otherwise(longer)
    rows = rows.select("words", "n", F.col("k0").alias("key"), F.array(*shorter).alias("_shorter"), longer.alias(f"{name}_longer"))
    single = words.select("key", F.col("n").alias("_single")).hint("merge")
    return rows.join(single, "key").select("words", "n", F.concat(F.array("_single"), "_shorter").alias(name), f"{name}_longer")


def score_phrases(phrases: DataFrame, words: DataFrame, covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """words, a, l, r, score of each phrase that no longer one covers, at the cut where it scores least."""
    left = _beside(phrases, words, F.col("words"), "left")
    right = _beside(phrases, words, F.reverse("words"), "right").drop("n")
    both = left.join(right.hint("merge"), "words").withColumnRenamed("n", "a")
    covering = F.greatest("left_longer", "right_longer")
    both = both.filter(covering.isNull() | (covering * 100 < F.col("a") * covered_percent))
    size = F.size("words")

    def cut(k: int) -> Column:
        l, r = F.get("left", F.lit(k - 1)), F.get("right", size - k - 1)
        # Decimals, as the product may pass 64 bits.
        exact = F.call_function("div", F.col("a").cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(7,0)"), (l + r).cast("decimal(20,0)"))
        return F.when(size > k, F.struct(exact.cast("long").alias("score"), F.lit(k).alias("k"), l.alias("l"), r.alias("r")))

    best = F.array_min(F.array(*[cut(k) for k in range(1, MAX_WORDS)]))
    return both.select("words", "a", best.alias("cut")).select("words", "a", "cut.l", "cut.r", "cut.score")


def find_collocations(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase has 2 to 4 words, none of the marks ``.,;:!?`` or line breaks between them, and occurs
    ``min_count`` times or more. ``a`` is its count, ``l`` and ``r`` those of its two parts, ``n`` that of all words of the
    language. A-Z count as lower case. NULL texts hold no words; a NULL language is ``und``; repeated rows
    count each time; texts are read whole, however long; other columns are not read. Equal scores are
    ordered by count, then by phrase.
    """
    docs = docs.select(F.col(text).alias("text"), F.coalesce(F.col(lang).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"))
    phrases, words, totals = count_phrases(docs, min_count)
    scored = score_phrases(phrases, words)
    for k in range(MAX_WORDS):
        named = words.select(F.col("key").alias(f"k{k}"), F.col("word").alias(f"t{k}"), *(["lang"] if k == 0 else []))
        scored = scored.withColumn(f"k{k}", F.get("words", F.lit(k))).join(named, f"k{k}", "left")
    phrase = F.concat_ws(" ", *[f"t{k}" for k in range(MAX_WORDS)])
    scored = scored.select("lang", phrase.alias("phrase"), "a", "l", "r", "score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    # One row for each language.
    out = ranked.join(totals, "lang")
    return out.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
