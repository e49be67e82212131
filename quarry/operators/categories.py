"""One clean category for every document, learned from its words where it has none."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import trimmed
from quarry.operators.analysis import analyze
from quarry.session import pin


def clean_category(category: Column) -> Column:
    """Lower case, single spaces, none at the ends; null where nothing is left."""
    return F.nullif(F.regexp_replace(F.lower(trimmed(category)), r"(?U)\s+", " "), F.lit(""))


def complete_categories(docs: DataFrame, fields: Sequence[str] = ("title", "subject")) -> DataFrame:
    """``id, core, category, score`` of every document; the score is that of a learned category.

    Documents with a category are the examples of a naive Bayes model over the
    words of ``fields``, each count raised by one.  Of scores equal at six
    decimals, the category whose name comes first counts.  Without any example,
    category and score are null.

    A category gains over its score for unknown words only by words that its
    examples share with the document.  So documents are joined with the
    categories they share words with; the best of all others depends on the
    number of words alone and is found once for each number.  The list of
    categories, a row for each with two counts, goes to every task.
    """
    cleaned = docs.withColumn("category", clean_category(F.col("category")))
    words = pin(analyze(cleaned, fields, keys=("category",)).groupBy("id", "category", "term").agg(F.count(F.lit(1)).alias("times")))
    known, unknown = F.col("category").isNotNull(), F.col("category").isNull()
    model = pin(words.where(known).groupBy("category", "term").agg(F.sum("times").alias("n")))
    total = model.agg(F.count_distinct("term").alias("terms")).first().terms
    sizes = pin(cleaned.where(known).groupBy("category").agg(F.count(F.lit(1)).alias("examples"))
                .join(model.groupBy("category").agg(F.sum("n").alias("n")), "category", "left"))
    examples = sizes.agg(F.sum("examples").alias("examples")).first().examples or 1
    classes = sizes.select("category", F.ln(F.col("examples") / examples).alias("prior"), F.ln(F.coalesce("n", F.lit(0)) + total).alias("per_word"))

    lengths = words.where(unknown).groupBy("id").agg(F.sum("times").alias("length"))
    todo = pin(cleaned.where(unknown).select("id").join(lengths, "id", "left").select("id", F.coalesce("length", F.lit(0)).alias("length")))
    score = lambda prior, per_word, length: prior - F.when(length > 0, length * per_word).otherwise(0.0)
    candidate = lambda s, category: F.struct((-F.round(s, 6)).alias("worse"), category.alias("category"), s.alias("score"))

    every = classes.agg(F.collect_list(F.struct("category", "prior", "per_word")).alias("classes"))
    by_length = (todo.select("length").distinct().join(F.broadcast(every))
                 .select("length", F.array_min(F.transform("classes", lambda c: candidate(score(c.prior, c.per_word, F.col("length")), c.category))).alias("best")))
    gains = (words.where(unknown).select("id", "term", "times").join(model, "term")
             .groupBy("id", "category").agg(F.sum(F.col("times") * F.ln(F.col("n") + 1)).alias("gain")))
    sharing = (gains.join(classes, "category").join(todo, "id")
               .select("id", candidate(score(F.col("prior"), F.col("per_word"), F.col("length")) + F.col("gain"), F.col("category")).alias("best")))
    learned = (todo.join(by_length, "length").select("id", "best").unionByName(sharing)
               .groupBy("id").agg(F.min("best").alias("best")))
    return (cleaned.select("id", "core", "category").join(learned, "id", "left")
            .select("id", "core", F.coalesce("category", "best.category").alias("category"), F.when(unknown, F.col("best.score")).alias("score")))
