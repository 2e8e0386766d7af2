"""Toxicity of documents by maximum-scoring segments of token log-odds."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslens.llm.textblocks import Block, lower_case, mix, shingle_sets, text_blocks, words
from campuslens.operators.reuse import materialize

# At most this many labelled documents are used for fitting, and at most this
# many tokens enter the lexicon; both bound what reaches the driver.
SAMPLE_ROWS = 20_000
LEXICON_TOKENS = 50_000

# Word beginnings of so many bytes are tokens beside the whole words, so that
# compounds and inflected forms speak for what they share.
BEGINNINGS = (4, 5, 6, 7, 8)

PRIOR_DOCUMENTS = 20.0  # weight of the Dirichlet prior, in documents
LEAST_PRIOR = 0.5  # documents of either kind that every token is taken to stand in beforehand
STANDARD_ERRORS = 3.0  # by so many, log-odds are lowered before they count
LEAST_GAP_COST = 0.02  # what each token outside the lexicon costs a passage at least
LEAST_SCORE = 0.7  # documents from this score on count as toxic

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted token hashes with their scores, the cost of other tokens, and the calibration."""

    tokens: np.ndarray
    scores: np.ndarray
    gap_cost: float
    decay: float
    slope: float
    offset: float


def passages(places: np.ndarray, scores: np.ndarray, gap_cost: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (first token, last token, score), in linear time.

    ``places`` are the ascending positions of the tokens that score above
    zero; every token between them costs ``gap_cost``.  Each segment scores
    more than any part of it and can't be extended to score more.
    """
    found: list[tuple[int, int, float, float]] = []  # first, last, running total before and after it
    total, at = 0.0, -1
    for place, score in zip(places.tolist(), scores.tolist()):
        before = total - gap_cost * (place - at - 1)
        total, at = before + score, place
        first, low = place, before
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j -= 1
            if j < 0 or found[j][3] >= total:
                break
            first, low = found[j][0], found[j][2]
            del found[j:]
        found.append((first, place, low, total))
    return [(first, last, after - before) for first, last, before, after in found]


def _tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of each word of a block, and its text: a column for words and one for each length of beginnings.

    Words that are no longer than a beginning have a 0 there.
    """
    found = words(block, _LETTERS)
    data = np.concatenate([lower_case(block.data), np.zeros(max(BEGINNINGS), np.uint8)])
    tokens, start = np.zeros((len(found.hashes), 1 + len(BEGINNINGS)), np.uint64), np.zeros(len(found.hashes), np.uint64)
    tokens[:, 0] = found.hashes
    for k in range(max(BEGINNINGS)):
        start |= data[found.begins + k].astype(np.uint64) << np.uint64(8 * k)
        if k + 1 in BEGINNINGS:
            tokens[:, 1 + BEGINNINGS.index(k + 1)] = np.where(found.ends - found.begins > k + 1, mix(start + np.uint64(k + 1)), 0)
    return tokens, found.rows


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per token: toxic and clean documents that hold it, and how often either kind uses it."""
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
        for block in text_blocks(batch.column("text")):
            tokens, rows = _tokens(block)
            rows = np.repeat(rows, tokens.shape[1])[tokens.ravel() > 0]
            tokens = tokens.ravel()[tokens.ravel() > 0]
            label = toxic[block.start:block.stop][rows]
            order = np.lexsort((rows, tokens))
            token, row, label = tokens[order], rows[order], label[order]
            new = np.ones(len(token), bool)
            new[1:] = token[1:] != token[:-1]
            once = new.copy()
            once[1:] |= row[1:] != row[:-1]
            starts = np.flatnonzero(new)
            if len(starts):
                sums = [np.add.reduceat(x.astype(np.int64), starts) for x in (once & label, once & ~label, label, ~label)]
                yield pa.RecordBatch.from_arrays([pa.array(token[starts].view(np.int64)), *map(pa.array, sums)],
                                                 ["token", "in_toxic", "in_clean", "toxic_uses", "clean_uses"])


def _evidence(found: list[tuple[int, int, float]], n_tokens: int, decay: float) -> float:
    """How unlikely the passages of a text are by chance, as a sum of negative log E-values.

    The best segment score of random text follows an extreme-value law: of
    ``n`` tokens, ``n * exp(-decay * score)`` segments reach a score by chance.
    """
    return sum(max(0.0, decay * score - np.log(max(n_tokens, 1))) for _, _, score in found)


class _Lexicon:
    """Scores of the words of texts: of each word's tokens the best one counts."""

    def __init__(self, tokens: np.ndarray, scores: np.ndarray):
        self.tokens, self.scores = tokens, scores
        self.likely = np.zeros(1 << 20, bool)  # rules out most tokens before they are looked up
        self.likely[tokens % np.uint64(1 << 20)] = True

    def best(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of the words with a score, which entry of the lexicon gives it, and the text of every word."""
        tokens, rows = _tokens(block)
        place, column = np.nonzero(self.likely[tokens % np.uint64(1 << 20)])
        token = tokens[place, column]
        entry = np.minimum(np.searchsorted(self.tokens, token), max(len(self.tokens) - 1, 0))
        known = self.tokens[entry] == token if len(self.tokens) else np.zeros(0, bool)
        place, entry = place[known], entry[known]
        order = np.lexsort((-self.scores[entry], place))
        place, entry = place[order], entry[order]
        first = np.ones(len(place), bool)
        first[1:] = place[1:] != place[:-1]
        return place[first], entry[first], rows

    def scan(self, column: pa.Array, gap_cost: float) -> Iterator[tuple[list, int]]:
        """Passages and number of words of each text."""
        for block in text_blocks(column):
            n = block.stop - block.start
            place, entry, rows = self.best(block)
            bounds = np.searchsorted(rows, np.arange(n + 1))
            cuts = np.searchsorted(place, bounds)
            for k in range(n):
                mine = slice(cuts[k], cuts[k + 1])
                found = passages(place[mine] - bounds[k], self.scores[entry[mine]], gap_cost) if cuts[k] < cuts[k + 1] else []
                yield found, int(bounds[k + 1] - bounds[k])

    def uses(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many words have their score from each entry, and how many (entry -1) have none."""
        total = np.zeros(len(self.tokens) + 1, np.int64)
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                _, entry, rows = self.best(block)
                total += np.bincount(entry, minlength=len(total))
                total[-1] += len(rows) - len(entry)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(np.arange(len(total) - 1), -1)), pa.array(total)], ["entry", "uses"])


def _calibrate(scores: np.ndarray, uses: np.ndarray, total: int) -> tuple[float, float]:
    """Gap cost, and the rate at which chance segments of clean text become rarer with their score.

    The gap cost makes clean text lose twice what its tokens score.  The rate
    is then the positive root of E[exp(x * token score)] = 1.
    """
    share = np.maximum(uses, 0.5) / max(total, 1.0)
    gap_cost = max(LEAST_GAP_COST, float(2 * (share * scores).sum()))
    rest = max(1.0 - share.sum(), 1e-9)
    low, high = 0.0, 20.0
    for _ in range(60):
        x = (low + high) / 2
        above = (share * np.exp(np.minimum(x * scores, 500))).sum() + rest * np.exp(-x * gap_cost) > 1
        low, high = (low, x) if above else (x, high)
    return gap_cost, max(low, 1e-3)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps with a weak prior on both."""
    design, w = np.stack([x, np.ones(len(x))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        gradient = design.T @ (y - p) - 0.01 * w
        curve = (design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        w = w + np.clip(np.linalg.solve(curve, gradient), -2, 2)
    return float(max(w[0], 0.0)), float(w[1])


def _sketch(text: pa.Array) -> pa.Array:
    """A hash of the three smallest hashes of three words in a row, on which only near copies of a text agree."""
    least = [int(mix(s[:3] * np.array([1, 3, 5][:len(s)], np.uint64)).sum()) if len(s) else 0
             for block in text_blocks(text) for s in shingle_sets(words(block, _LETTERS), block.stop - block.start, 3)]
    return pa.array(np.array(least, np.uint64).view(np.int64))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn token log-odds and their calibration from labelled documents.

    At most ``sample_rows`` labelled documents are used, chosen by a hash of
    their id.  Tokens are words and their beginnings.  A token's score is its
    log-odds of being used by a toxic rather than a clean document under a
    Dirichlet prior that follows its overall frequency, lowered by
    ``STANDARD_ERRORS`` standard errors, which follow the number of documents
    that hold it; tokens above zero form the lexicon, the best
    ``LEXICON_TOKENS`` of them.

    Of near copies only one counts, as their words would otherwise seem to
    speak for whatever label the copies share.

    Labels without id or value are ignored; of repeated labels the largest
    counts.  Without any labels every document later scores 0.5.
    """
    known = labels.select(F.col(id_col).alias("key"), F.col(label_col).cast("int").alias("toxic")).dropna()
    share = min(1.0, 2 * sample_rows / max(known.count(), 1))  # about twice the sample, before the best hashes are taken
    sample = (known.filter(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < share * 1_000_000)
              .groupBy("key").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("key"), "key").limit(sample_rows))
    labelled = materialize(
        docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text")).join(F.broadcast(sample), "key").withColumn("sketch", F.arrow_udf(_sketch, "bigint")("text"))
        .groupBy("sketch")
        .agg(F.min_by(F.struct("text", "toxic"), F.struct("key", "text")).alias("one")).select("one.*"))
    sizes = {r["toxic"]: r["n"] for r in labelled.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = sum(n for t, n in sizes.items() if t), sizes.get(0, 0)
    if not toxic or not clean:
        none = np.zeros(0)
        return ToxicityModel(none.astype(np.uint64), none, LEAST_GAP_COST, 1.0, 0.0, 0.0 if toxic == clean else (4.0 if toxic else -4.0))
    sums = ["in_toxic", "in_clean", "toxic_uses", "clean_uses"]
    counts = labelled.mapInArrow(_counts, "token bigint, " + ", ".join(f"{c} bigint" for c in sums))
    counts = counts.groupBy("token").agg(*[F.sum(c).alias(c) for c in sums])
    prior = LEAST_PRIOR + (F.col("in_toxic") + F.col("in_clean")) * (PRIOR_DOCUMENTS / (toxic + clean))
    odds = F.log((F.col("toxic_uses") + prior) / toxic) - F.log((F.col("clean_uses") + prior) / clean)
    error = F.sqrt(1 / (F.col("in_toxic") + prior) + 1 / (F.col("in_clean") + prior))
    found = (counts.withColumn("score", odds - STANDARD_ERRORS * error).filter("score > 0")
             .orderBy(F.desc("score"), "token").limit(LEXICON_TOKENS).toPandas())
    tokens = found["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(tokens)
    tokens, scores = tokens[order], found["score"].to_numpy(float)[order]
    lexicon = _Lexicon(tokens, scores)
    used = np.zeros(len(tokens) + 1)
    uses = labelled.filter("toxic = 0").mapInArrow(lexicon.uses, "entry bigint, uses bigint")
    for entry, n in uses.groupBy("entry").agg(F.sum("uses")).collect():  # at most one row per entry
        used[entry] = n
    gap_cost, decay = _calibrate(scores, used[:-1], used.sum())

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [_evidence(found, n, decay) for found, n in lexicon.scan(batch.column("text"), gap_cost)]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(values, pa.float64())],
                                             ["toxic", "evidence"])

    seen = labelled.mapInArrow(evidence, "toxic int, evidence double").toPandas()
    slope, offset = _logistic(np.log1p(seen["evidence"].to_numpy(float)), (seen["toxic"] > 0).to_numpy(float))
    return ToxicityModel(tokens, scores, gap_cost, decay, slope, offset)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and its ``passages`` for every whole text.

    A passage is a maximal run of tokens that speak for toxicity together:
    its first and last token, counted from 0, and its score.  Passages weigh
    by how unlikely a text of that length has them by chance.  NULL and empty
    texts have no passages and get the score of a text without evidence.
    Existing columns named ``toxicity`` or ``passages`` are replaced.
    """
    lexicon, gap_cost, decay = _Lexicon(model.tokens, model.scores), model.gap_cost, model.decay
    slope, offset = model.slope, model.offset
    kind = "struct<toxicity: double, passages: array<struct<first_token: int, last_token: int, score: double>>>"
    passage = pa.list_(pa.struct([("first_token", pa.int32()), ("last_token", pa.int32()), ("score", pa.float64())]))

    @F.arrow_udf(kind)
    def rate(text: pa.Array) -> pa.Array:
        values, spans = [], []
        for found, n in lexicon.scan(text, gap_cost):
            x = slope * np.log1p(_evidence(found, n, decay)) + offset
            values.append(float(1 / (1 + np.exp(-x))))
            spans.append([{"first_token": a, "last_token": b, "score": s} for a, b, s in found])
        return pa.StructArray.from_arrays([pa.array(values, pa.float64()), pa.array(spans, passage)],
                                          ["toxicity", "passages"])

    rated = docs.withColumn("__rated", rate(F.col(text_col)))
    return rated.withColumn("toxicity", F.col("__rated.toxicity")).withColumn(
        "passages", F.col("__rated.passages")).drop("__rated")
