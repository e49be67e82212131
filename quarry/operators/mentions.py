"""Where documents mention others by name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import token_array
from quarry.operators.analysis import stop_set
from quarry.session import pin


def title_names(docs: DataFrame, core: str, stop_terms: DataFrame) -> DataFrame:
    """The names that titles of a core give: ``name`` (words joined by spaces), ``n_words, id``, one row per document.

    Titles without words, or of stop words only, name nothing.
    """
    words = docs.where(F.col("core") == core).select("id", token_array(F.col("title")).alias("words"))
    telling = (words.select("id", F.explode("words").alias("term")).join(stop_set(stop_terms, None), "term", "left_anti").select("id").distinct())
    return words.join(telling, "id", "left_semi").select(F.array_join("words", " ").alias("name"), F.size("words").alias("n_words"), "id")


def name_mentions(docs: DataFrame, names: DataFrame, fields: Sequence[str] = ("title", "subject")) -> DataFrame:
    """``id, core, name, mentions``: how often each document has a name's words in a row within a field.

    ``names`` holds distinct ``name, n_words``.  An occurrence within one of a
    longer name does not count; those that only overlap do.  Runs of words are
    cut for the lengths that names have, and only where a name's first word
    stands, then joined with the names.  Neither side has to fit into a task.
    """
    firsts = names.groupBy(F.substring_index("name", " ", 1).alias("term")).agg(F.collect_set("n_words").alias("lengths"))
    texts = None
    for field in fields:
        part = docs.select("id", "core", F.lit(field).alias("field"), token_array(F.col(field)).alias("words")).where(F.size("words") > 0)
        texts = part if texts is None else texts.unionByName(part)
    longest = names.agg(F.max("n_words").alias("n")).first().n or 0
    ahead = F.transform("words", lambda _, i: F.slice("words", i + 1, F.lit(max(longest, 1))))  # cut first, so that no row carries a whole text
    starts = (texts.select("id", "core", "field", F.posexplode(ahead).alias("start", "ahead")).withColumn("term", F.get("ahead", F.lit(0))))
    runs = (starts.join(firsts, "term").select("id", "core", "field", "start", "ahead", F.explode("lengths").alias("n_words"))
            .where(F.col("n_words") <= F.size("ahead"))
            .select("id", "core", "field", "start", "n_words", F.array_join(F.slice("ahead", F.lit(1), F.col("n_words")), " ").alias("name")))
    found = runs.join(names.select("name"), "name", "left_semi").withColumn("end", F.col("start") + F.col("n_words"))
    before = Window.partitionBy("id", "field").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    whole = found.withColumn("reached", F.max("end").over(before)).where(F.col("reached").isNull() | (F.col("reached") < F.col("end")))
    return whole.groupBy("id", "core", "name").agg(F.count(F.lit(1)).alias("mentions"))


def mentions_of(docs: DataFrame, core: str, stop_terms: DataFrame, root: str) -> DataFrame:
    """Mentions of a core's documents in all other cores: ``id, core, name, mentions, assets``.

    The ids behind each name are stored in folder ``root``, in order of name;
    ``assets`` is their number.
    """
    spark = docs.sparkSession
    title_names(docs, core, stop_terms).repartitionByRange("name", "id").sortWithinPartitions("name", "id").write.parquet(root)
    names = pin(spark.read.parquet(root).groupBy("name", "n_words").agg(F.count(F.lit(1)).alias("assets")))
    return name_mentions(docs.where(F.col("core") != core), names).join(names, "name").select("id", "core", "name", "mentions", "assets")
