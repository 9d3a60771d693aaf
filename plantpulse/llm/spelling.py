"""Groups spelling variants: words one letter apart, led to the form that most texts use.

A word is cut into two chunks. One inserted, deleted or replaced letter spoils at
most one of them, so every variant of the word holds the other, in the same place or
moved by one. Chunks of one word therefore meet the positional grams of the others
in an equality join, and only words that share most of their letters are compared.
The cut depends on the word's length: longer words have longer, rarer chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantpulse.llm.common import stored

#: Letters a word has at least, and places in which it must stand in all texts together.
LEAST_LETTERS, LEAST_COUNT = 7, 2
#: A word's form is this many times as frequent as the word.
MORE_FREQUENT = 10
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def long_words(text: Column) -> Column:
    """The runs of at least ``LEAST_LETTERS`` Latin letters in a text, with a-z for A-Z and accented capitals as they are."""
    runs = F.regexp_extract_all(text, F.lit(rf"[A-Za-zÀ-ÿ]{{{LEAST_LETTERS},}}"), F.lit(0))
    return F.transform(runs, lambda w: F.when(w.rlike("[À-Þ]"), F.translate(w, CAPITALS, CAPITALS.lower())).otherwise(F.lower(w)))


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n``: how often each word occurs in the column ``text``, for words of ``LEAST_LETTERS`` that do so ``LEAST_COUNT`` times.

    Words are runs of Latin letters; A-Z count as a-z. Null texts have none.
    """
    return docs.select(F.explode(long_words(F.col("text"))).alias("word")).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= LEAST_COUNT)


def _keys(moved: Column) -> Column:
    """How a word can meet one of ``letters`` letters that is ``moved`` letters shorter: by a chunk and half of the other chunk.

    A chunk before the edit keeps its place, one after it moves with it. The spoiled
    chunk has two halves, and the edit leaves one of them whole, too. That keeps words
    apart that share no more than a frequent beginning or end. Keys are hashes; the
    words that meet are compared anyway.
    """
    letters = F.col("letters")
    middle = F.floor(letters / 2).cast("int")
    early, late = F.floor(middle / 2).cast("int"), F.floor((letters + middle) / 2).cast("int")

    def part(start: Column | int, end: Column) -> Column:
        return F.substring(F.col("word"), F.lit(1) + start, end - start)

    first, second = part(0, middle), part(middle + moved, letters + moved)
    return F.explode(F.array(*[
        F.xxhash64(letters, F.lit(place), chunk, half) for place, (chunk, half) in enumerate([
            (first, part(middle, late)), (first, part(late + moved, letters + moved)),
            (second, part(0, early)), (second, part(early + moved, middle + moved))])])).alias("key")


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n`` for all words of ``words`` (``word, n``) that differ by exactly one letter, in both directions.

    The chunks of each word are joined to the grams of words as long or one letter
    longer. Grams that no chunk can meet are not written. The comparison is part of
    the join, so words that are not near leave no rows.
    """
    chunks = words.withColumn("letters", F.length("word")).select("word", "n", _keys(F.lit(0))).alias("a")
    grams = words.withColumn("letters", F.explode(F.array(F.length("word"), F.length("word") - 1))).select(
        "word", "n", _keys(F.length("word") - F.col("letters"))).alias("b")
    a, b = F.col("a.word"), F.col("b.word")
    once = (F.length(a) < F.length(b)) | (a < b)
    pairs = chunks.join(grams.hint("merge"), (F.col("a.key") == F.col("b.key")) & once & (F.levenshtein(a, b, 1) == 1))
    # A letter added next to its like can leave several chunks whole.
    pairs = pairs.select(a.alias("a"), F.col("a.n").alias("a_n"), b.alias("b"), F.col("b.n").alias("b_n")).distinct()
    both = F.array(
        F.struct(F.col("a").alias("word"), F.col("a_n").alias("n"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("b_n").alias("n"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    return pairs.select(F.explode(both).alias("p")).select("p.*")


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` where ``root`` is the last word reached from ``word`` by following ``form``; each pass doubles the steps taken.

    Every step leads to a more frequent word, so there are no circles and few steps.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if reached.join(onward, "root", "left_semi").isEmpty():
            return reached
        reached = stored(reached.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of the column ``text`` (see ``word_counts``).

    ``form`` is the most frequent of the near words, the first in code-point order
    where several are, provided that it is ``MORE_FREQUENT`` times as frequent as the
    word; else null, as is its count ``form_n``. ``root`` is where the forms of forms
    end, the word itself without a form. ``n_near`` counts the near words.
    """
    words = stored(word_counts(docs))
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("top"), F.first("n").alias("n"))
    leads = -F.col("top.order") >= MORE_FREQUENT * F.col("n")
    near = stored(near.select("word", "n_near", F.when(leads, F.col("top.near")).alias("form"), F.when(leads, -F.col("top.order")).alias("form_n")))
    roots = _last_forms(near.filter("form is not null"))
    return words.join(near.join(roots, "word", "left"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
