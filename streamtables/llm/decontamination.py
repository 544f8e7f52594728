"""Find documents that contain benchmark items, also with other numbers, names or units in them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Template windows of this many words are compared.
WINDOW = 5
#: An item counts as contained if a document has so much of its windows.
CONTAINED = 0.8
#: Up to so many rows of item windows, or of found pairs, are sent to every executor; more are joined by a shuffle.
BROADCAST_ROWS = 200_000

#: What becomes a placeholder, in this order: numbers, then units after a number, then
#: names (capitalised words inside a sentence). Each pattern stays within one word, so
#: that template and text keep the same word positions.
NUMBER = r"\d[\d.,:/]*"
UNIT = r"(?:%|°C|kg|mg|g|km|cm|mm|m|mi|ft|l|ml|s|min|h|days?|hours?|minutes?|years?|dollars?|euros?)(?![\p{L}\p{N}])"
NAME = r"(?<=[\p{Ll},;] )\p{Lu}\p{Ll}+"
#: Any capitalised word. One that begins a sentence may be a name or not, so texts are compared both ways.
CAPITALISED = r"(?<![\p{L}\p{N}])\p{Lu}\p{Ll}+"
#: A window needs so many words besides placeholders to tell a text by.
LEAST_LITERAL = 2


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def template_of(text: Column) -> Column:
    """Text with typed placeholders, #, @ and ~, for numbers, names and units."""
    text = F.regexp_replace(F.regexp_replace(text, F.lit(NAME), F.lit("@")), F.lit(NUMBER), F.lit("#"))
    return F.when(F.contains(text, F.lit("#")), F.regexp_replace(text, F.lit(r"(?<=#)(\s?)" + UNIT), F.lit("$1~"))).otherwise(text)


def both_templates(texts: DataFrame) -> DataFrame:
    """texts with the words of the columns `text` and `template` in lower case: `heard`, `words`, and `renamed`, where all capitalised ones are placeholders."""
    renamed = F.regexp_replace("template", F.lit(CAPITALISED), F.lit("@"))
    return texts.withColumns({"heard": words_of(F.lower("text")), "words": words_of(F.lower("template")), "renamed": words_of(F.lower(renamed))}).drop("template")


def _run(words: str, i: Column, width: int = WINDOW) -> Column:
    return F.xxhash64(*(F.get(words, i + k) for k in range(width)))


def windows(words: str, width: int = WINDOW, of: Callable[[Column], Column] | None = None) -> Column:
    """Hash of each run of `width` words, or what `of` makes of its place; none where there are fewer words."""
    places = F.sequence(F.lit(0), F.size(words) - width)
    return F.when(F.size(words) >= width, F.transform(places, of or (lambda i: _run(words, i, width)))).otherwise(F.array().cast("array<bigint>"))


def template_windows(texts: DataFrame) -> DataFrame:
    """texts with `plain`, the windows of the template. Those of hardly anything but placeholders have the words of the text itself."""
    literal = lambda i: sum((F.get("literal", i + k) for k in range(1, WINDOW)), F.get("literal", i))
    plain = windows("words", of=lambda i: F.when(literal(i) >= LEAST_LITERAL, _run("words", i)).otherwise(_run("heard", i)))
    return texts.withColumn("literal", F.zip_with("words", "heard", lambda a, b: (a == b).cast("int"))).withColumn("plain", plain).drop("literal")


def _bounded(frame: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(frame) if rows <= BROADCAST_ROWS else frame


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document and benchmark item that it contains: id, row, item, contained and same_slots.

    Both are turned into templates, whose windows meet in a hash join. An item is
    contained if at least CONTAINED of its windows are found. Where an item has
    placeholders, what fills them must agree: each value of the item stands for one
    value of the document throughout, so a question with other numbers is caught and
    a text that only has the same shape isn't. A document may have several texts of one
    shape, so one that agrees is enough. same_slots tells whether all values
    of one equal the item's own.

    Windows that hold hardly anything but placeholders, as in lists of numbers, are
    compared word for word. So are items of fewer words than a window, wherever in a
    text they stand; those of one word are only found where they are all of the text.

    `row` is a hash of id and text. Null and empty texts contain nothing; an item
    without text is in no document; items that repeat are found alike.
    """
    said = F.coalesce(F.col(item_text), F.lit(""))
    items = template_windows(both_templates(benchmark.select(F.col(item_column).alias("item"), said.alias("text"), template_of(said).alias("template")))).drop("text")
    literal = lambda i: F.size(F.filter(F.slice("renamed", i + 1, WINDOW), lambda w: ~w.rlike("[#@~]")))
    telling = windows("renamed", of=lambda i: F.when(literal(i) >= LEAST_LITERAL, _run("renamed", i)))
    short = F.size("heard").between(1, WINDOW - 1)
    places = (items.select("item", F.when(short, F.array(_run("heard", F.lit(0)))).otherwise(F.col("plain")).alias("plain"), telling.alias("renamed"))
              .select("item", F.size("plain").alias("n"), F.posexplode(F.arrays_zip("plain", "renamed")).alias("item_at", "both"))
              .select("item", "n", "item_at", F.explode(F.array("both.plain", "both.renamed")).alias("window")).where(F.col("window").isNotNull()).distinct())
    # At most WINDOW - 1 numbers: how many words short items have.
    widths = sorted(r.n for r in items.where(short).select(F.size("heard").alias("n")).distinct().collect())
    briefly = [F.when((F.size("heard") == 1) | F.lit(n > 1), windows("heard", n)).otherwise(F.array().cast("array<bigint>")).alias(f"of_{n}") for n in widths]
    row = F.xxhash64(F.col(id_column).cast("string"), text_column).alias("row")
    texts = documents.select(F.col(id_column).alias("id"), row, F.col(text_column).alias("text"))
    # Where words were put in or left out, no single alignment has enough windows; then those with most are checked.
    enough = lambda s: F.size(s.places) >= F.least(CONTAINED * F.col("n"), F.col("most"))
    here = F.when(F.col("both.plain") == F.col("both.renamed"), F.array("both.plain")).otherwise(F.array("both.plain", "both.renamed"))
    found = (template_windows(both_templates(texts.withColumn("template", template_of(F.col("text")))))
             .select("id", "row", "plain", windows("renamed").alias("renamed"), *briefly)
             .select("id", "row", F.posexplode(F.arrays_zip("plain", "renamed", *(f"of_{n}" for n in widths))).alias("at", "both"))
             .select("id", "row", "at", F.explode(F.concat(here, F.array(*(f"both.of_{n}" for n in widths))) if widths else here).alias("window"))
             .join(_bounded(places, places.count()), "window")
             .groupBy("id", "row", "item", "n", (F.col("at") - F.col("item_at")).alias("shift")).agg(F.collect_set("item_at").alias("places"))
             .groupBy("id", "row", "item", "n").agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("hits"), F.max(F.size("places")).alias("most"), F.collect_list(F.struct("shift", "places")).alias("shifts"))
             .where(F.col("hits") >= CONTAINED * F.col("n")).select("id", "row", "item", F.filter("shifts", enough).alias("shifts"), (F.col("hits") / F.col("n")).alias("contained")).checkpoint())
    at = F.sequence(F.lit(0), F.size("words") - 1)
    slots = F.filter(at, lambda i: F.get("words", i).rlike("[#@~]"))
    starts = F.filter(at, lambda i: F.get("words", i) != F.get("renamed", i))
    with_slots = items.where(F.size("words") > 0).select("item", F.col("heard").alias("said"), slots.alias("slots"), starts.alias("starts")).where(F.size("slots") + F.size("starts") > 0)
    asked = found.join(with_slots, "item")
    heard = lambda i: F.when(i < F.size("heard"), F.get("heard", i))
    pair = lambda i, s: F.struct(F.get("said", i).alias("item"), heard(i + s.shift).alias("text"))
    pairs = lambda s: F.array_distinct(F.filter(F.transform("slots", lambda i: pair(i, s)), lambda p: p.text.isNotNull()))
    # The beginning of a sentence needn't be a name, so it only tells whether the text is the item's own, and only where the texts meet.
    met = lambda s: F.filter("starts", lambda i: F.exists(s.places, lambda p: (p <= i) & (i < p + WINDOW)))
    own = lambda s: F.forall(F.transform(met(s), lambda i: pair(i, s)), lambda p: p.item.eqNullSafe(p.text))
    checked = F.transform("shifts", lambda s: F.struct(pairs(s).alias("pairs"), own(s).alias("own")))
    filled = (texts.select("row", "text").join(_bounded(asked, asked.count()), "row").withColumn("heard", words_of(F.lower("text"))).withColumn("checked", checked)
              .select("row", "item", F.exists("checked", lambda c: F.size(c.pairs) == F.size(F.array_distinct(c.pairs["item"]))).alias("agree"),
                      F.exists("checked", lambda c: c.own & F.forall(c.pairs, lambda p: p.item == p.text)).alias("same"))
              .groupBy("row", "item").agg(F.max("agree").alias("agree"), F.max("same").alias("same")))
    return (found.join(filled, ["row", "item"], "left").where(F.coalesce("agree", F.lit(True)))
            .select(F.col("id").alias(id_column), "row", F.col("item").alias(item_column), "contained", F.coalesce("same", F.lit(True)).alias("same_slots")))


def leaked_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with how much of each."""
    return find_benchmark_items(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet")).drop("row")
