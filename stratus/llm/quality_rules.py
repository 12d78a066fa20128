"""Quality rules over whole texts, in built-in functions only: counts, and a likelihood ratio.

The ratio compares the n-grams of trusted texts with those of the whole corpus. Every word gives
itself and its last characters, which carry the evidence for words that are rare, and every two
neighbours give a pair, so that the order of words counts. An n-gram weighs the log of its
probability among trusted texts over that in the corpus. A text's score is the mean weight of its
words and endings plus that of its pairs. Text like the trusted texts scores about zero or more,
text unlike them far below.

N-grams are counted by hash in two tables, one for words and endings and one for pairs. Their width
grows with the square root of the corpus's size, much as vocabularies do. Counts are
added up in each task before they are shuffled. The weights, under three bytes each, then go to every
task, so that the n-grams of a text are weighed where they are read and only its sums leave the task.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.columns import broadcast_few, pack, pick, unpack
from stratus.sources.store import materialize

ENDING = 3
SMOOTHING = 5.0  # n-grams with little evidence weigh next to nothing
WEIGHT_UNITS = 1000  # weights are whole thousandths, so sums do not depend on their order
WIDTH_PER_ROOT = 25  # counts in a table, per square root of the corpus's bytes, rounded up to a power of two
CHUNK = 64  # neighbouring weights that share a row
BROADCAST_WEIGHTS = 1 << 28  # some 700 MB, of a corpus of 100 billion words; beyond it, n-grams are shuffled to them
LEAST_RATIO = -0.5
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
TRUSTED_TEXTS = 20_000

SPACES = " \t\n\v\f\r"
WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and use it any number of times in `body`."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), lambda w: w != "")


def repeated_words(word: Column) -> Column:
    """Words that lie in a three-word window found at least twice among the words."""

    def covered(keys: Column) -> Column:
        ranked = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))
        twice = let(
            ranked,
            lambda s: F.filter(s, lambda x, j: (F.get(s, j - 1).k == x.k) | (F.get(s, j + 1).k == x.k)),
        )
        starts = F.sort_array(F.transform(twice, lambda x: x.i))
        steps = let(starts, lambda p: F.transform(p, lambda a, j: F.least(F.lit(3), F.coalesce(F.get(p, j + 1) - a, F.lit(3)))))
        return F.aggregate(steps, F.lit(0), lambda a, n: a + n)

    def windows(h: Column) -> Column:
        starts = F.slice(h, F.lit(1), F.greatest(F.size(h) - 2, F.lit(0)))
        return F.transform(starts, lambda w, i: F.xxhash64(w, F.get(h, i + 1), F.get(h, i + 2)))

    keys = let(F.transform(word, lambda w: F.xxhash64(w)), windows)
    return let(keys, lambda k: F.when(F.size(F.array_distinct(k)) < F.size(k), covered(k)).otherwise(F.lit(0)))


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda s: F.regexp_like(s, F.lit(r"[^\x20\x09-\x0D]")))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def _places(texts: DataFrame, width: int, *keep: str) -> DataFrame:
    """(keep..., place): the place in the tables of every n-gram of every text, one row each.

    Words and endings are placed below `width`, pairs from there on. The words are split and joined
    to their neighbours without higher-order functions, so that the whole step is compiled.
    """
    body = F.btrim("text", F.lit(SPACES))
    split = texts.where(F.length(body) > 0).select(*keep, F.split(body, WHITE_SPACE).alias("word"))
    after = F.slice("word", F.lit(2), F.size("word") - 1)
    each = split.select(*keep, F.inline(F.arrays_zip("word", after)).alias("word", "next"))
    place = lambda *value: F.pmod(F.xxhash64(*value), F.lit(width)).cast("int")
    pair = F.when(F.col("next").isNotNull(), place("word", "next") + width)
    three = F.array(place("word"), place(F.lit(ENDING), F.right("word", F.lit(ENDING))), pair)
    return each.select(*keep, F.explode(three).alias("place")).where("place IS NOT NULL")


@dataclass
class Weights:
    """Log-probability ratios by place, in thousandths: words and endings first, then pairs."""

    width: int
    table: DataFrame  # (chunk, ws): the weights of CHUNK neighbouring places

    def scores(self, texts: DataFrame) -> DataFrame:
        """(text_key, log_ratio) of every text with words, from (text_key, text). Copies of a text change no mean."""
        listed = _places(texts, self.width, "text_key").withColumn("chunk", F.expr(f"CAST(place DIV {CHUNK} AS INT)"))
        table = F.broadcast(self.table) if 2 * self.width <= BROADCAST_WEIGHTS else self.table
        weighed = listed.join(table, "chunk", "left").select("text_key", (F.col("place") >= self.width).alias("pair"), F.coalesce(F.get("ws", F.col("place") % CHUNK).cast("long"), F.lit(0)).alias("w"))
        total = lambda value, kind: F.sum(F.when(kind, value).otherwise(F.lit(0)))
        mean = lambda kind: total(F.col("w"), kind) / F.greatest(total(F.lit(1), kind), F.lit(1)) / WEIGHT_UNITS
        return weighed.groupBy("text_key").agg((mean(~F.col("pair")) + mean(F.col("pair"))).alias("log_ratio"))


def log_ratios(trusted: DataFrame, corpus: DataFrame, text: str = "text") -> Weights:
    """Weights from the whole of both tables; all are 0 if either has no words."""
    n_bytes = pick(corpus, text=text).agg(F.sum(F.octet_length("text"))).first()[0] or 0
    width = 1 << math.ceil(math.log2(WIDTH_PER_ROOT * math.sqrt(n_bytes + 1)))

    sides = [_places(pick(texts, text=text), width).withColumn("trusted", F.lit(t)) for texts, t in ((corpus, 0), (trusted, 1))]
    count = lambda t: F.sum(F.when(F.col("trusted") == t, F.lit(1)).otherwise(F.lit(0)))
    counts = materialize(sides[0].unionByName(sides[1]).groupBy("place").agg(count(0).alias("c"), count(1).alias("t")))
    n_t, n_c = counts.agg(F.sum("t"), F.sum("c")).first()
    ratio = F.log((F.col("t") + SMOOTHING) / ((n_t or 0) / (n_c or 1) * F.col("c") + SMOOTHING)) if n_t and n_c else F.lit(0.0)
    weight = F.round(WEIGHT_UNITS * ratio).cast("smallint")
    # A chunk keeps its entries by position; places without any count weigh nothing.
    entries = F.map_from_entries(F.collect_list(F.struct((F.col("place") % CHUNK).alias("at"), weight.alias("w"))))
    chunks = counts.groupBy(F.expr(f"CAST(place DIV {CHUNK} AS INT)").alias("chunk")).agg(entries.alias("m"))
    listed = F.transform(F.sequence(F.lit(0), F.lit(CHUNK - 1)), lambda at: F.coalesce(F.element_at("m", at), F.lit(0).cast("smallint")))
    return Weights(width, materialize(chunks.select("chunk", listed.alias("ws"))))


def apply_quality_rules(docs: DataFrame, weights: Weights, text: str = "text", least_ratio: float = LEAST_RATIO) -> DataFrame:
    """`docs` with the measures of each text and `kept`.

    `n_words`, `word_chars` (characters in words), `n_symbols` (of `#*$%&|<>`), `n_dup_lines`,
    `n_repeat_words`, `log_ratio`, `base_failed` (fewer than 50 words, or more than half of them
    in repeated three-word windows) and `kept` (not failed, and a log ratio of at least
    `least_ratio`). A null or empty text has no words, a log ratio of 0, and fails. Input columns
    named like the results are replaced.
    """
    packed = pack(docs, text=text).withColumn("text_key", F.xxhash64("text"))
    body = F.col("text")
    measured = packed.withColumn(
        "m",
        let(
            words(body),
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                (F.size(F.split(F.coalesce(body, F.lit("")), SYMBOLS)) - 1).cast("long").alias("n_symbols"),
                duplicate_lines(body).cast("long").alias("n_dup_lines"),
                repeated_words(w).cast("long").alias("n_repeat_words"),
            ),
        ),
    ).select("text", "rest", "text_key", "m.*")
    scores = broadcast_few(materialize(weights.scores(packed.select("text_key", "text"))))
    measured = measured.join(scores, "text_key", "left").withColumn("log_ratio", F.coalesce("log_ratio", F.lit(0.0)))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    judged = measured.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("log_ratio") >= least_ratio))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "log_ratio", "base_failed", "kept")
    return unpack(judged, docs, names, text=text)


def trusted_texts(docs: DataFrame, labels: DataFrame, most: int = TRUSTED_TEXTS) -> DataFrame:
    """Texts of documents labelled as good: at most `most` ids, chosen by hash, so that they can be broadcast."""
    good = pick(labels, doc_id="doc_id", quality="quality").where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
    chosen = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return pick(docs, doc_id="doc_id", text="text").join(F.broadcast(chosen), "doc_id", "left_semi").select("text")
