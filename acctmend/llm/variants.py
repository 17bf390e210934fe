"""Grouping spelling variants: words one edit apart, found by rotations.

A word with an end mark is written as a ring.  Cut after a character and read without it, the
ring of ``w`` gives the rest of the word; words that differ only there give the same rest, and so
does the word that lacks the character, as a whole ring.  So all rotations are written down,
each without its last character and in full, and sorted; what stands side by side is near.

A rest and the character left out give the word back, so no words are sent along, and a rest has
at most as many words as there are letters, however common they are.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctmend.llm.text import stored
from acctmend.sources.fs import shared_work_dir

MIN_LENGTH, MIN_COUNT = 7, 2
#: How many times as common as a variant its form must be.
COMMONER = 10
#: Words whose rotations one task writes down; these take some fifty times the room of the words.
WORDS_PER_TASK = 100_000
END = "$"
RUN = f"[A-Za-zÀ-ÿ]{{{MIN_LENGTH},}}"


def frequent_words(docs: DataFrame) -> DataFrame:
    """How often each word of the texts occurs: ``word``, ``n``.

    Words are runs of Latin letters up to U+00FF, A-Z lower-cased, of at least ``MIN_LENGTH``
    characters and ``MIN_COUNT`` occurrences.  Null texts have no words.
    """
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(RUN), F.lit(0))).alias("run"))
    words = runs.select(F.translate("run", ascii_uppercase, ascii_lowercase).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_COUNT)


def near_words(words: DataFrame) -> DataFrame:
    """For each word with others one edit away: their number (``n_near``) and the commonest (``best``: n, word)."""
    rest = lambda i, skipped: F.concat(F.expr(f"substring(word, {i} + {1 + skipped})"), F.lit(END), F.expr(f"substring(word, 1, {i})"))
    left_out = lambda skipped: F.expr("substring(word, i + 1, 1)") if skipped else F.lit("")
    entry = lambda i, skipped: F.struct(rest(i, skipped).alias("rest"), F.struct(left_out(skipped).alias("left_out"), "n").alias("this"))
    dealt = words.repartition(words.count() // WORDS_PER_TASK + 1, "word")
    at = dealt.select("word", "n", F.explode(F.expr("sequence(0, length(word))")).alias("i"))
    both = F.when(F.col("i") < F.length("word"), F.array(entry("i", 1), entry("i", 0))).otherwise(F.array(entry("i", 0)))
    rotations = at.select(F.inline(both))
    # Most rests occur once, so grouping them before they are dealt out would only sort them once more.
    together = rotations.withColumn("members", F.collect_list("this").over(Window.partitionBy("rest"))).where(F.size("members") > 1)

    # A character beside an equal one can be left out at either place; only the first one counts.
    before = F.substring_index("rest", END, -1)
    word = lambda m: F.concat(before, m["left_out"], F.substring_index("rest", END, 1))
    doubled = lambda m: (m["left_out"] != "") & F.endswith(before, m["left_out"])
    is_near = lambda a, b: (a["left_out"] != b["left_out"]) & ~(((a["left_out"] == "") & doubled(b)) | ((b["left_out"] == "") & doubled(a)))
    ranked = lambda m: F.struct((-m["n"]).alias("minus_n"), word(m).alias("word"))
    near = F.transform(F.filter("members", lambda other: is_near(F.col("this"), other)), ranked)
    links = together.select(word(F.col("this")).alias("word"), near.alias("near"))
    return links.groupBy("word").agg(F.sum(F.size("near")).alias("n_near"), F.min(F.array_min("near")).alias("best")).where("n_near > 0")


def spelling_variants(words: DataFrame) -> DataFrame:
    """Each word with the form that it is a variant of: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``words`` has distinct words (without the end mark) and how often each occurs.  The form is the
    commonest word one edit away (the first by name among equals), if it is at least
    ``COMMONER`` times as common; ``root`` is the last form when forms of forms are followed.
    """
    work = shared_work_dir(words.sparkSession, "variants")
    words = stored(words.select("word", "n"), f"{work}/words")
    near = near_words(words).withColumnRenamed("word", "_word")
    found = words.join(near, words["word"] == near["_word"], "left")
    best_n = -F.col("best.minus_n")
    is_form = best_n >= COMMONER * F.col("n")
    columns = [F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, best_n).alias("form_n")]
    found = stored(found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), *columns), f"{work}/near")

    # Each round doubles the forms that are followed. A form is ten times as common as its variant, so few rounds do.
    roots = stored(found.where("form is not null").select("word", F.col("form").alias("root")), f"{work}/roots-0")
    for turn in range(1, 64):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), f"{work}/roots-{turn}")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
