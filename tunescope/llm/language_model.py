"""Likelihood of texts under a hidden Markov model trained by Baum-Welch on all documents."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunescope.workspace import new_run_dir

STATES = 8
#: The ``WORDS`` most frequent words have an emission of their own in each state, and so has every word
#: that occurs ``OFTEN`` times, so their number grows with the texts. Other words fall into classes.
WORDS, OFTEN, CLASSES = 1 << 17, 64, 512
#: Words whose counts every task holds, besides those with an emission; the counts of rarer words are joined.
KNOWN = 1 << 17
#: How many of ``PARTS`` equal parts of the documents each training pass reads. The first passes are
#: short and find the states; the last one reads every training document and sets all rates.
PARTS, PASSES = 32, (1, 1, 1, 1, 1, 1, 2, 4, 8, 32)
#: Training works through documents of about ``GROUP_TOKENS`` tokens at once, the longest of ``HELD_TOKENS`` first,
#: and through longer documents than ``STRETCH`` in stretches.
STRETCH, GROUP_TOKENS, HELD_TOKENS = 1 << 16, 1 << 19, 1 << 22
#: Stands for the end of a document; no word contains white space.
END = b"\n"


def tokens(text: bytes | None) -> list[bytes]:
    """Words of a text with A-Z in lower case, and the end."""
    words = (text or b"").lower().split()
    words.append(END)
    return words


def word_class(word: bytes) -> int:
    """Rare words share emissions by their last letters, which tell languages and kinds apart."""
    tail = word[-3:]
    return (tail[-1] * 31 + tail[len(tail) // 2] * 7 + tail[0]) % CLASSES


def own_words(counts: dict[bytes, int]) -> list[bytes]:
    """The words with an emission of their own; ``counts`` has the most frequent word first."""
    return [w for i, (w, n) in enumerate(counts.items()) if i < WORDS or n >= OFTEN]


@dataclass
class Lexicon:
    """Counts of the most frequent words, and totals over all words of the training documents.

    The words of ``own_words`` are symbols of their own. Any other word is the symbol of its class;
    within the class, its probability follows its count, and one count is left for unseen words.
    """

    counts: dict[bytes, int]
    total: int
    distinct: int
    class_total: np.ndarray
    class_distinct: np.ndarray

    def __post_init__(self):
        self.symbols = own = own_words(self.counts)
        self.place = {w: i for i, w in enumerate(self.counts)}
        # both end with an entry for words that aren't here, whose place is -1
        self.logs = np.log10(np.array([*self.counts.values(), 0]) + 1)
        self.symbol = np.array([*(word_class(w) - CLASSES for w in self.counts), -1])
        self.symbol[[self.place[w] for w in own]] = np.arange(len(own))
        weights = np.concatenate([[self.counts[w] for w in own], self.class_total]).astype(float) + 1
        self.background = weights / weights.sum()
        self.class_scale = np.log10(self.class_total + self.class_distinct + 1.0)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """For each word its place in ``counts``, or -1, and its symbol. A class has a negative number, -1 for the last."""
        place = np.fromiter(map(self.place.get, words, repeat(-1)), np.int64, len(words))
        symbols, other = self.symbol[place], np.flatnonzero(place < 0)
        symbols[other] = [word_class(words[i]) - CLASSES for i in other.tolist()]
        return place, symbols


@dataclass
class HiddenMarkov:
    start: np.ndarray
    step: np.ndarray
    emit: np.ndarray  # a row for each symbol


def first_model(background: np.ndarray, states: int) -> HiddenMarkov:
    """States that are nearly alike and tend to stay; training pulls them apart."""
    noise = np.random.default_rng(7).gamma(2.0, size=(len(background), states))
    emit = background[:, None] * noise
    step = np.full((states, states), 0.05 / max(1, states - 1))
    np.fill_diagonal(step, 0.95 if states > 1 else 1.0)
    return HiddenMarkov(np.full(states, 1 / states), step, emit / emit.sum(axis=0))


def log_likelihood(model: HiddenMarkov, flat: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Exact log10 probability of each symbol sequence, by the scaled forward recursion.

    ``flat`` has the sequences one after another. All take their steps together, longest first.
    """
    order = np.argsort(-sizes, kind="stable")
    begins, left = (np.cumsum(sizes) - sizes)[order], sizes[order]
    active = np.searchsorted(-left, -np.arange(left[0] if len(left) else 0), "left")
    result, forward = np.zeros(len(sizes)), None
    for t, n in enumerate(active.tolist()):
        forward = (model.start if t == 0 else forward[:n] @ model.step) * model.emit[flat[begins[:n] + t]]
        scale = forward.sum(axis=1)
        forward /= scale[:, None]
        result[:n] += np.log10(scale)
    back = np.empty(len(sizes))
    back[order] = result
    return back


def _transfers(model: HiddenMarkov, flat: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """What each stretch does to the odds of the states before its first token (rows), by its last token (columns).

    Each result is right up to a factor of its own.
    """
    states = len(model.start)
    order = np.argsort(-sizes, kind="stable")
    at, left = begins[order], sizes[order]
    moved, spare = np.tile(np.eye(states), (len(left), 1, 1)), np.empty((len(left), states, states))
    for t, n in enumerate(np.searchsorted(-left, -np.arange(left[0] if len(left) else 0), "left").tolist()):
        odds = model.emit[flat[at[:n] + t]]
        odds /= odds.max(axis=1, keepdims=True)
        if t:
            np.matmul(moved[:n].reshape(-1, states), model.step, out=spare[:n].reshape(-1, states))
            np.multiply(spare[:n], odds[:, None], out=moved[:n])
        else:
            moved *= odds[:, None]
        if t % 16 == 0:
            moved[:n] /= moved[:n].sum(axis=(1, 2), keepdims=True)
    back = np.empty_like(moved)
    back[order] = moved
    return back


def _edges(model: HiddenMarkov, flat: np.ndarray, begins: np.ndarray, sizes: np.ndarray, pieces: np.ndarray):
    """Forward odds at the token before each stretch, and backward odds at its last token, over the whole sequence."""
    before, after = np.ones((2, len(begins), len(model.start)))
    first = (np.cumsum(pieces) - pieces)[pieces > 1]
    count = pieces[pieces > 1]
    long = np.repeat(pieces, pieces) > 1
    moves, row = _transfers(model, flat, begins[long], sizes[long]), np.cumsum(long) - 1
    for nth in range(1, count.max(initial=0)):
        at = first[count > nth] + nth
        odds = model.start if nth == 1 else before[at - 1] @ model.step
        odds = (np.broadcast_to(odds, (len(at), odds.shape[-1]))[:, None] @ moves[row[at - 1]])[:, 0]
        before[at] = odds / odds.sum(axis=1, keepdims=True)
    for nth in range(count.max(initial=0) - 1, 0, -1):
        at = first[count > nth] + nth
        odds = (moves[row[at]] @ after[at][:, :, None])[:, :, 0] @ model.step.T
        after[at - 1] = odds / odds.sum(axis=1, keepdims=True)
    return before, after


def expected_counts(model: HiddenMarkov, flat: np.ndarray, sizes: np.ndarray):
    """Baum-Welch counts over the whole sequences: of starts, of steps and of symbols by state.

    Long sequences are worked through in stretches, side by side. What comes before and after
    a stretch is known from ``_edges``, so the counts are those of the undivided sequence.
    """
    states = len(model.start)
    pieces = -(-sizes // STRETCH)
    begins = np.repeat(np.cumsum(sizes) - sizes, pieces)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begins, left = begins + nth * STRETCH, np.minimum(np.repeat(sizes, pieces) - nth * STRETCH, STRETCH)
    before, after = _edges(model, flat, begins, left, pieces)
    starts, steps, emits = np.zeros(states), np.zeros((states, states)), np.zeros_like(model.emit)
    order = np.argsort(-left, kind="stable")
    full = (np.cumsum(left[order]) - left[order]) // GROUP_TOKENS
    for group in np.split(order, np.flatnonzero(np.diff(full)) + 1) if len(order) else []:
        at, size, opens = begins[group], left[group], nth[group] == 0
        active = np.searchsorted(-size, -np.arange(size[0]), "left").tolist()
        forward, shown, seen, shares = [], [], [], []
        for t, n in enumerate(active):
            symbols = flat[at[:n] + t]
            odds = model.emit[symbols]
            came = forward[-1][:n] @ model.step if t else np.where(opens[:, None], model.start, before[group] @ model.step)
            now = came * odds
            scale = now.sum(axis=1, keepdims=True)
            forward.append(now / scale)
            shown.append(odds / scale)
            seen.append(symbols)
        backward = np.ones((0, states))
        for t in range(len(active) - 1, -1, -1):
            n, known = active[t], len(backward)
            if known < n:  # stretches that end here
                ends = after[group[known:n]]
                ends = ends / (forward[t][known:] * ends).sum(axis=1, keepdims=True)
                backward = np.concatenate([backward, ends])
            share = forward[t] * backward
            shares.append(share)
            ahead = shown[t] * backward
            if t:
                steps += forward[t - 1][:n].T @ ahead
                backward = ahead @ model.step.T
            else:
                starts += share[opens].sum(axis=0)
                steps += before[group[~opens]].T @ ahead[~opens]
        symbols, share = np.concatenate(seen[::-1]) % len(emits), np.concatenate(shares)
        for s in range(states):
            emits[:, s] += np.bincount(symbols, share[:, s], len(emits))
    return starts, steps * model.step, emits


def _next_model(model: HiddenMarkov, background: np.ndarray, starts, steps, emits) -> HiddenMarkov:
    """The model that the counts make likeliest, drawn slightly towards even and background rates."""
    emit = emits + 50 * background[:, None]
    step = steps + 1.0
    return HiddenMarkov((starts + 1) / (starts + 1).sum(), step / step.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64()),
             pa.array([word_class(w) for w in counts], pa.int32())], ["word", "n", "class"]
        )

    for batch in batches:
        for text in batch.column(0):
            counts.update(tokens(text.as_py()))
            if len(counts) > 400_000:  # what a task holds stays bounded
                yield rows()
                counts.clear()
    yield rows()


def count_words(texts: DataFrame) -> DataFrame:
    """How often each token occurs in ``text`` (binary): ``word``, ``n`` and the word's ``class``."""
    partial = texts.select("text").mapInArrow(_count_words, "word binary, n long, class int")
    return partial.groupBy("word", "class").agg(F.sum("n").alias("n"))


def build_lexicon(words: DataFrame) -> Lexicon:
    """Read the ``KNOWN`` most frequent words, all that occur ``OFTEN`` times, and the totals of ``words``."""
    often = words.where(F.col("n") >= OFTEN)
    top = often if often.count() > KNOWN else words.orderBy(F.desc("n"), "word").limit(KNOWN)
    top = top.select("word", "n").toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    counts = dict(zip(top.column(0).to_pylist(), top.column(1).to_pylist()))
    totals = words.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect()
    per_class = np.zeros((2, CLASSES))
    for row in totals:
        per_class[:, row["class"]] = row["n"], row["words"]
    for word in own_words(counts):
        per_class[:, word_class(word)] -= counts[word], 1
    return Lexicon(counts, sum(r["n"] for r in totals), sum(r["words"] for r in totals), *per_class)


def _all_tokens(texts: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """The tokens of all texts, one after another, and how many each text has."""
    words: list[bytes] = []
    stops = [0]
    for text in texts:
        words += tokens(text.as_py())
        stops.append(len(words))
    return words, np.diff(stops)


def _encoded(lexicon: Lexicon, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Symbols of many texts, one after another, and how many each text has."""
    held, size = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, 2000):
            words, sizes = _all_tokens(batch.column(0).slice(start, 2000))
            held.append((lexicon.encode(words)[1].astype(np.int32), sizes))
            size += len(words)
            if size >= HELD_TOKENS:
                yield tuple(map(np.concatenate, zip(*held)))
                held, size = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def train_model(texts: DataFrame, lexicon: Lexicon, part: Column, states: int = STATES) -> HiddenMarkov:
    """Baum-Welch: tasks add up expected counts, Spark sums them, and the sums make the next model.

    ``part`` deals the rows of ``texts`` into ``PARTS`` parts. Each short pass reads other parts, and
    the last pass reads all rows, so the model that is returned rests on counts of every text.
    """
    spark, model, done = texts.sparkSession, first_model(lexicon.background, states), 0
    shared = spark.sparkContext.broadcast(lexicon)
    symbols = len(lexicon.background)
    for size in PASSES:
        now = spark.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch], now=now) -> Iterator[pa.RecordBatch]:
            total = np.zeros((symbols + states + 1, states))
            for flat, sizes in _encoded(shared.value, batches):
                starts, steps, emits = expected_counts(now.value, flat, sizes)
                total[:symbols] += emits
                total[symbols:-1] += steps
                total[-1] += starts
            rows = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.int32())] + [pa.array(total[rows, s]) for s in range(states)],
                ["symbol", *(f"s{s}" for s in range(states))],
            )

        chosen = (texts if size >= PARTS else texts.where((part >= done) & (part < done + size))).select("text")
        schema = "symbol int, " + ", ".join(f"s{s} double" for s in range(states))
        sums = chosen.mapInArrow(run, schema).groupBy("symbol").agg(*(F.sum(f"s{s}").alias(f"s{s}") for s in range(states)))
        found, total = sums.toArrow(), np.zeros((symbols + states + 1, states))
        total[found.column(0).to_numpy()] = np.stack([found.column(s + 1).to_numpy() for s in range(states)], axis=1)
        model = _next_model(model, lexicon.background, total[-1], total[symbols:-1], total[:symbols])
        done += size
        now.destroy()
    return model


#: What scoring returns for each text, and for each of its words whose count has to be joined.
SCORED = "row long, id long, word binary, n long, tokens long, known long, base double, score double"


def _score(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, model = shared.value
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for start in range(0, batch.num_rows, 2500):
                part = batch.slice(start, 2500)
                yield from _score_part(lexicon, model, part.column(0), part.column(1), row)
                row += part.num_rows

    return run


def _score_part(lexicon: Lexicon, model: HiddenMarkov, numbers: pa.Array, texts: pa.Array, row: int) -> Iterator[pa.RecordBatch]:
    """A row for each text, and one for each of its words that ``lexicon`` lacks."""
    whole = math.log10(lexicon.total + lexicon.distinct + 1)
    words, sizes = _all_tokens(texts)
    place, symbols = lexicon.encode(words)
    owner, known, rare = np.repeat(np.arange(len(sizes)), sizes), np.flatnonzero(place >= 0), np.flatnonzero(place < 0)
    add_up = lambda at, values=None: np.bincount(owner[at], values, len(sizes))
    logs = add_up(known, lexicon.logs[place[known]])
    # a word of a class also needs its share of the class; what rare words lack here is joined
    shared = np.flatnonzero(symbols < 0)
    score = log_likelihood(model, symbols, sizes)
    score += add_up(shared, lexicon.logs[place[shared]] - lexicon.class_scale[symbols[shared]])
    names, kinds = [c.split()[0] for c in SCORED.split(", ")], (pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3, *[pa.float64()] * 2)

    def table(*columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    rows = row + np.arange(len(sizes))
    # white space keeps this row's key apart from all words, and the number from other rows
    keys = [b" %d" % r for r in rows.tolist()]
    yield table(rows, numbers, keys, np.zeros(len(sizes), int), sizes, add_up(known), logs - whole * sizes, score)
    found = pa.table({"text": owner[rare], "word": pa.array([words[i] for i in rare.tolist()], pa.binary())})
    found = found.group_by(["text", "word"]).aggregate([([], "count_all")]).combine_chunks()
    text, none = found.column("text").to_numpy(), np.zeros(len(found))
    yield table(rows[text], numbers.take(pa.array(text)), found.column("word").combine_chunks(), found.column("count_all").combine_chunks(),
                *[none.astype(int)] * 2, none, none)


def score_texts(docs: DataFrame, held_out: Column, part: Column, id_col: str = "doc_id", text_col: str = "text",
                states: int = STATES) -> DataFrame:
    """Score every whole text after learning from the rows where ``held_out`` is false.

    ``part`` (0 to ``PARTS`` - 1) deals rows into training passes. Returns ``id``, ``n_tokens``,
    ``n_known`` (tokens that the training texts have), ``train_tokens``, ``base_score``, the log10
    probability by smoothed word counts alone, and ``score``, that of the hidden Markov model. A null or
    empty text has one token, its end. Counts of all words stay in a table: frequent ones are held by
    every task, and those of rare words reach the texts by a join.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").cast("binary").alias("text"),
        held_out.alias("held_out"), part.alias("part"),
    )
    training = rows.where("not held_out")
    path = new_run_dir(spark, "words")
    count_words(training).write.parquet(path)
    words = spark.read.schema("word binary, class int, n long").parquet(path)
    lexicon = build_lexicon(words)
    model = train_model(training, lexicon, F.col("part"), states)
    shared = spark.sparkContext.broadcast((lexicon, model))
    scored = rows.select("id", "text").mapInArrow(_score(shared), SCORED)
    joined = scored.join(words.select("word", F.col("n").alias("count")), "word", "left")
    rare = F.col("n") * F.log10(F.coalesce("count", F.lit(0)) + 1)
    sums = joined.groupBy("row", "id").agg(
        F.sum("tokens").alias("n_tokens"),
        F.sum(F.col("known") + F.when(F.col("count").isNotNull(), F.col("n")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + rare).alias("base_score"), F.sum(F.col("score") + rare).alias("score"),
    )
    return sums.select(
        "id", "n_tokens", "n_known", F.lit(lexicon.total).cast("long").alias("train_tokens"), "base_score", "score"
    )
